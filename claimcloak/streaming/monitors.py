"""Streaming monitors for identifier publication thresholds and data quality in claims."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    get,
    sort_array,
    struct,
    trunc,
)
from pyspark.sql.streaming import DataStreamWriter

from claimcloak.functions.identifiers import is_well_formed
from claimcloak.operators.ranking import first_per_key
from claimcloak.sinks.scratch import materialize, scratch_scope
from claimcloak.sources.discovery import find_sources
from claimcloak.sources.records import unpivot_identifiers
from claimcloak.sources.warehouse import CLAIM_TABLES
from claimcloak.streaming.job import StreamJob, Streams, upsert_into


class ThresholdCrossingStream(StreamJob):
    """Records the load time at which each identifier had enough beneficiaries to be published.

    State holds only the earliest `threshold + 1` beneficiaries per identifier. The result is exact
    even for out-of-order rows: an evicted beneficiary can re-enter only with a timestamp earlier
    than any previously seen for them. Each task applies the same limit before the shuffle by
    identifier.
    """

    tables = ("carrier_lines",)
    schema = (
        "tin string, first_ts timestamp_ntz, crossed_ts timestamp_ntz, "
        "arrivals array<struct<load_ts: timestamp_ntz, bene_id: bigint>>"
    )
    key = ("tin",)

    def writers(self, streams: Streams) -> dict[str, DataStreamWriter]:
        visits_df = (
            streams["carrier_lines"]
            .select(col("tax_num").alias("tin"), "bene_id", "load_ts")
            .where(~self.policy.is_sentinel() & col("bene_id").isNotNull())
        )
        return {"crossings": visits_df.writeStream.foreachBatch(self._save)}

    def result(self) -> DataFrame:
        return self.saved.read().where(col("crossed_ts").isNotNull()).drop("arrivals")

    def _save(self, batch_df: DataFrame, batch_id: int) -> None:
        required_count = self.policy.threshold + 1
        first_seen_df = batch_df.groupBy("tin", "bene_id").agg(
            F.min("load_ts").alias("load_ts")
        )
        arrivals_df = (
            first_per_key(
                first_seen_df, ["tin"], ["load_ts", "bene_id"], required_count
            )
            .groupBy("tin")
            .agg(collect_list(struct("load_ts", "bene_id")).alias("arrived"))
        )
        sorted_arrivals = sort_array(concat("arrived", coalesce("known", array())))
        # array_position is 1-based and index is 0-based, so each beneficiary's first entry is kept.
        deduped_arrivals = F.filter(
            "in_order",
            lambda arrival, index: array_position(
                "in_order.bene_id", arrival["bene_id"]
            )
            > index,
        )
        load_times = col("arrivals.load_ts")
        with scratch_scope(self.spark):
            arrivals_df = materialize(arrivals_df, "arrived")
            state_df = self.saved.lookup(arrivals_df).select(
                "tin", col("arrivals").alias("known")
            )
            updates_df = (
                arrivals_df.join(state_df, "tin", "left")
                .withColumn("in_order", sorted_arrivals)
                .withColumn("arrivals", F.slice(deduped_arrivals, 1, required_count))
                .where(~col("arrivals").eqNullSafe(col("known")))
                .withColumns(
                    {
                        "first_ts": get(load_times, 0),
                        "crossed_ts": get(load_times, required_count - 1),
                    }
                )
            )
            self.saved.upsert(updates_df, batch_id)


class WeeklyQualityStream(StreamJob):
    """Counts null, sentinel, valid and malformed identifiers per column and load week."""

    tables = CLAIM_TABLES
    schema = (
        "table_name string, column_name string, week_start date, row_count bigint, "
        "null_ids bigint, sentinel_ids bigint, valid_ids bigint, malformed_ids bigint"
    )
    key = ("table_name", "column_name", "week_start")

    def writers(self, streams: Streams) -> dict[str, DataStreamWriter]:
        identifiers_df = unpivot_identifiers(
            find_sources(streams), "table_name", "column_name", "load_ts"
        )
        week_start = trunc(col("load_ts").cast("date"), "week").alias("week_start")
        tin = col("tin")
        is_sentinel = self.policy.is_sentinel()
        metrics_df = identifiers_df.groupBy(
            "table_name", "column_name", week_start
        ).agg(
            count("*").alias("row_count"),
            count_if(tin.isNull()).alias("null_ids"),
            count_if(is_sentinel).alias("sentinel_ids"),
            count_if(~is_sentinel & is_well_formed(tin)).alias("valid_ids"),
            count_if(~is_sentinel & ~is_well_formed(tin)).alias("malformed_ids"),
        )
        return {"weekly_quality": upsert_into(self.saved, metrics_df)}
