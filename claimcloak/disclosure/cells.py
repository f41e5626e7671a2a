"""Count beneficiaries per identifier by period or geography, with small-cell suppression."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, row_number, when

from claimcloak.functions.periods import new_period_labels, quarter_number
from claimcloak.operators.counts import (
    count_panel_sizes,
    patient_panels,
    split_ids,
    count_ids,
)
from claimcloak.operators.joins import lookup_join
from claimcloak.operators.sightings import with_previous_occurrence
from claimcloak.policy import DEFAULT_POLICY, Policy

UNKNOWN_STATE = "unknown"
POOLED = "*"


def get_service_quarters(records: DataFrame, *id_columns: str) -> DataFrame:
    """Return one row per `tin`, ID and service `quarter`, with the pair's `previous` quarter."""
    records_with_quarter = records.withColumn(
        "quarter", quarter_number(col("clm_thru_dt"))
    )
    return with_previous_occurrence(
        records_with_quarter, ["tin", *id_columns], "quarter"
    )


def explode_periods(occurrences: DataFrame) -> DataFrame:
    """Explode each (`quarter`, `previous`) row per `period` in which it is the first occurrence."""
    new_periods = new_period_labels(col("quarter"), col("previous"))
    return occurrences.withColumn("period", explode(new_periods))


def count_by_period(records: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Count beneficiaries and claims per identifier by service quarter, by year and overall.

    Small cells are dropped. Distinct counts are not additive across periods, and a rollup would
    shuffle every ID once per level, so a single shuffle builds a bitmask of each ID's quarters.
    """
    ids_by_period = explode_periods(
        get_service_quarters(split_ids(records), "bene_id", "clm_id")
    )
    return count_ids(ids_by_period, "period").where(policy.is_listed())


def with_home_state(panels: DataFrame, members: DataFrame) -> DataFrame:
    """Add `state_cd` to input already reduced to a few rows per identifier and beneficiary."""
    member_states = members.select("bene_id", "state_cd")
    panels_with_state = lookup_join(
        panels, member_states, "bene_id", "left", costly_rows=True
    )
    return panels_with_state.fillna({"state_cd": UNKNOWN_STATE})


def build_state_cells(
    records: DataFrame, members: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count beneficiaries per listed identifier and home state, with nulls for suppressed cells.

    Small cells get `primary` suppression. If their sum is also small, the smallest remaining cell
    gets `secondary` suppression so that the sum can't be derived from the published total.
    """
    # Filter early: Spark can't push this predicate down once panels are materialized for the join.
    panels = patient_panels(records.where(~policy.is_sentinel()))
    cells = count_panel_sizes(with_home_state(panels, members), "state_cd")
    is_small = ~policy.is_large()
    tin_window = Window.partitionBy("tin")
    cells = cells.withColumns(
        {
            "total": F.sum("cnt_bene_id").over(tin_window),
            "hidden": F.sum(when(is_small, col("cnt_bene_id"))).over(tin_window),
            "place": row_number().over(
                tin_window.orderBy(is_small, "cnt_bene_id", "state_cd")
            ),
        }
    )
    status = (
        when(is_small, "primary")
        .when((col("place") == 1) & ~policy.is_large("hidden"), "secondary")
        .otherwise("shown")
    )
    return cells.where(policy.is_listed("total")).select(
        "tin",
        "state_cd",
        status.alias("status"),
        when(status == "shown", col("cnt_bene_id")).alias("cnt_bene_id"),
    )


def build_geography_cells(
    records: DataFrame, members: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count beneficiaries by county, rolling small cells up to state level and then to `rest`."""
    member_locations = members.select("bene_id", "state_cd", "county_cd")
    panels = patient_panels(records.where(~policy.is_sentinel()))
    panels_with_location = lookup_join(
        panels, member_locations, "bene_id", "left", costly_rows=True
    )
    # An identifier has at most one cell per county, so all later steps share this one shuffle.
    cells = count_panel_sizes(
        panels_with_location, "state_cd", "county_cd"
    ).repartition("tin")

    has_state = col("state_cd").isNotNull()
    can_publish_county = has_state & col("county_cd").isNotNull() & policy.is_large()
    pooled_count = F.sum(when(~can_publish_county, col("cnt_bene_id")))
    cells = cells.withColumn(
        "pooled", pooled_count.over(Window.partitionBy("tin", "state_cd"))
    )
    can_publish_state = has_state & policy.is_large("pooled")

    geo_level = (
        when(can_publish_county, "county")
        .when(can_publish_state, "state")
        .otherwise("rest")
    )
    state = when(can_publish_county | can_publish_state, col("state_cd")).otherwise(
        POOLED
    )
    county = when(can_publish_county, col("county_cd")).otherwise(POOLED)
    return (
        cells.withColumns(
            {"geo_level": geo_level, "state_cd": state, "county_cd": county}
        )
        .groupBy("tin", "geo_level", "state_cd", "county_cd")
        .agg(F.sum("cnt_bene_id").alias("cnt_bene_id"))
        .where(policy.is_large())
    )
