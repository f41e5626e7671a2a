"""Monthly sketches for estimating distinct counts over longer periods without rereading claims."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    trunc,
    xxhash64,
)

from claimcloak.disclosure.cells import UNKNOWN_STATE
from claimcloak.functions.periods import new_period_labels, quarter_number
from claimcloak.operators.joins import lookup_join

SKETCH_TABLE = "monthly_reach"
# 2^14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def build_monthly_sketches(records: DataFrame, members: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of people and TINs per home state and service month."""
    # Hash the TIN first: sketches ignore empty strings, which must count like any other TIN.
    dated_records = records.where(col("clm_thru_dt").isNotNull()).select(
        xxhash64("tin").alias("tin"),
        "bene_id",
        trunc("clm_thru_dt", "month").alias("month"),
    )
    return (
        lookup_join(
            dated_records, members.select("bene_id", "state_cd"), "bene_id", "left"
        )
        .fillna({"state_cd": UNKNOWN_STATE})
        .groupBy("state_cd", "month")
        .agg(
            hll_sketch_agg("bene_id", HLL_LG_CONFIG_K).alias("people"),
            hll_sketch_agg("tin", HLL_LG_CONFIG_K).alias("tins"),
        )
    )


def estimate_reach_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into quarterly, yearly and overall estimates per state."""
    return (
        sketches.withColumn(
            "period", explode(new_period_labels(quarter_number(col("month"))))
        )
        .groupBy("state_cd", "period")
        .agg(
            hll_sketch_estimate(hll_union_agg("people")).alias("est_people"),
            hll_sketch_estimate(hll_union_agg("tins")).alias("est_tins"),
        )
    )
