"""Exact running counts of beneficiaries and claims, with small-cell suppression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from claimcloak.functions.periods import days_after_quarter, quarter_start
from claimcloak.operators.counts import LIST_SCHEMA, split_ids, count_ids
from claimcloak.operators.tokenize import with_tokens
from claimcloak.policy import DEFAULT_POLICY, Policy
from claimcloak.sources.discovery import find_sources
from claimcloak.sources.records import union_records
from claimcloak.sources.warehouse import CLAIM_TABLES
from claimcloak.streaming.first_arrivals import deduplicate_stream
from claimcloak.streaming.job import StreamJob, Streams, TokenizingJob, upsert_into


def running_counts(records: DataFrame, *group_cols: str) -> DataFrame:
    """Count distinct beneficiaries and claims per identifier on a stream.

    Streaming doesn't support `count_distinct`. The state store holds one small entry per
    (identifier, ID) pair rather than one set per identifier, so a hot key is spread across all
    partitions and each micro-batch touches only its own entries.
    """
    ids = split_ids(records.select("tin", *group_cols, "bene_id", "clm_id"))
    return count_ids(deduplicate_stream(ids), *group_cols)


class TokenListStream(TokenizingJob):
    """Maintains the token list. An identifier is written only once it passes the threshold."""

    tables = CLAIM_TABLES
    schema = LIST_SCHEMA
    key = ("tin",)

    def writers(self, streams: Streams) -> dict[str, DataStreamWriter]:
        counts = running_counts(union_records(find_sources(streams)))
        token_list = with_tokens(counts.where(self.policy.is_listed()), self.tokenizer)
        return {"token_list": upsert_into(self.saved, token_list)}


class QuarterlyCountsStream(StreamJob):
    """Maintains counts per identifier and service quarter, with small-cell suppression.

    A quarter closes `grace_days` after its last day. Lines loaded later are routed to `late_lines`.
    Lateness is based on each line's load timestamp, so routing is deterministic on replay.
    """

    tables = ("carrier_lines",)
    schema = "tin string, service_quarter date, cnt_bene_id bigint, cnt_clm_id bigint"
    key = ("tin", "service_quarter")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grace_days: int = 90,
        policy: Policy = DEFAULT_POLICY,
    ) -> None:
        super().__init__(spark, folder, policy)
        self.grace_days = grace_days

    def writers(self, streams: Streams) -> dict[str, DataStreamWriter]:
        lines = streams["carrier_lines"].dropna(subset=["tax_num", "clm_thru_dt"])
        service_date = col("clm_thru_dt")
        is_late = days_after_quarter(service_date, col("load_ts")) > self.grace_days
        records = lines.where(~is_late).withColumns(
            {"tin": col("tax_num"), "service_quarter": quarter_start(service_date)}
        )
        counts = running_counts(records, "service_quarter").where(
            self.policy.is_listed()
        )
        return {
            "quarterly_counts": upsert_into(self.saved, counts),
            "late_lines": self._append(lines.where(is_late), "late_lines"),
        }
