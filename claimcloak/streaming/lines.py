"""Row-level streaming jobs that tokenize claim lines and track each line's latest adjustment."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from claimcloak.functions.identifiers import failure_reason
from claimcloak.history import adjustments
from claimcloak.operators.tokenize import with_tokens
from claimcloak.streaming.first_arrivals import deduplicate_stream
from claimcloak.streaming.job import StreamJob, Streams, TokenizingJob


class TokenizedLinesStream(TokenizingJob):
    """Tokenizes and deduplicates claim lines, then appends them to `tokenized_lines`.

    Deduplication uses the token, so raw identifiers never reach the state store. Lines without a
    valid identifier go to `quarantine`. No threshold is applied, so the output is restricted.
    """

    tables = ("carrier_lines",)
    schema = "clm_id bigint, line_num int, bene_id bigint, vtin string"

    def writers(self, streams: Streams) -> dict[str, DataStreamWriter]:
        raw_lines = streams["carrier_lines"].withColumnRenamed("tax_num", "tin")
        lines = with_tokens(raw_lines, self.tokenizer)
        is_sentinel = self.policy.is_sentinel()
        is_valid = col("vtin").isNotNull() & ~is_sentinel
        valid_lines = lines.where(is_valid).select(
            "clm_id", "line_num", "bene_id", "vtin"
        )
        reason = when(is_sentinel, "sentinel").otherwise(failure_reason(col("tin")))
        rejected_lines = (
            lines.where(~is_valid).withColumn("reject_reason", reason).drop("vtin")
        )
        return {
            "tokenized_lines": self._append(
                deduplicate_stream(valid_lines), "tokenized_lines"
            ),
            "quarantine": self._append(rejected_lines, "quarantine"),
        }

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            f"{self.folder}/tokenized_lines"
        )


class AdjustmentStream(StreamJob):
    """Maintains the latest adjustment for each claim line from the change feed.

    Deleted lines are kept as tombstones so that an older change can't restore them. The result
    table resolves conflicts by adjustment order rather than batch order, so the job needs no
    other state. Changes that can't be applied go to `quarantine`.
    """

    tables = ("claim_adjustments",)
    schema = (
        "clm_id bigint, line_num int, adj_id bigint, deleted boolean, bene_id bigint, "
        "tax_num string, adj_ts timestamp_ntz"
    )
    key = adjustments.LINE_KEY
    newest_by = adjustments.ADJUSTMENT_ORDER

    def writers(self, streams: Streams) -> dict[str, DataStreamWriter]:
        change_feed = streams["claim_adjustments"]
        return {
            "decisions": change_feed.writeStream.foreachBatch(self._save),
            "quarantine": self._append(
                adjustments.get_rejected_changes(change_feed), "quarantine"
            ),
        }

    def result(self) -> DataFrame:
        return self.saved.read().drop("adj_ts")

    def _save(self, batch_df: DataFrame, batch_id: int) -> None:
        is_deleted = col("action_cd") == adjustments.DELETE
        latest_changes = adjustments.get_latest_changes(batch_df).withColumns(
            {
                "deleted": is_deleted,
                "bene_id": when(~is_deleted, col("bene_id")),
                "tax_num": when(~is_deleted, col("new_tax_num")),
            }
        )
        self.saved.upsert(latest_changes, batch_id)
