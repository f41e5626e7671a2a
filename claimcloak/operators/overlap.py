"""Compute exact patient overlap between identifiers without an all-pairs comparison.

Two identifiers become a candidate pair only if they share a patient. A low-fanout patient visits
at most `max_spread` identifiers, so the cost for these patients is linear in the input. High-fanout
patients, such as a test id billed everywhere, would produce a cross join and are handled by prefix
filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006): an identifier that needs an overlap of n
excludes its n - 1 highest-fanout patients. A qualifying pair still shares another patient, and the
high-fanout patients are then looked up only for pairs that could reach the threshold with them.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from claimcloak.operators.counts import count_panel_sizes, patient_panels
from claimcloak.operators.joins import lookup_join
from claimcloak.sinks.scratch import materialize

MAX_FANOUT = 256
PAIR_KEY = ["tin_a", "tin_b"]


@dataclass(frozen=True)
class PatientPanels:
    """The patients served by each identifier, materialized for reuse across passes.

    Attributes:
        visits: The distinct pairs of `tin` and `bene_id`.
        sizes: The patient count (`cnt_bene_id`) for each `tin`.
    """

    visits: DataFrame
    sizes: DataFrame

    @classmethod
    def of(cls, records: DataFrame) -> Self:
        """Build panels from records in a single scan."""
        visits = materialize(patient_panels(records), "visits")
        return cls(visits, materialize(count_panel_sizes(visits), "sizes"))

    def where(self, condition: Column) -> Self:
        """Filter panels by a condition on `tin` and `cnt_bene_id`."""
        sizes = self.sizes.where(condition)
        return type(self)(lookup_join(self.visits, sizes, "tin", "left_semi"), sizes)

    def overlapping_pairs(
        self, min_shared: int, max_spread: int = MAX_FANOUT, *, min_share: float = 0.0
    ) -> DataFrame:
        """Return all pairs of identifiers that meet the patient overlap thresholds.

        Args:
            min_shared: The minimum number of shared patients; must be at least 1.
            max_spread: The fanout above which a patient is treated as high-fanout. Affects the
                query plan, not the result.
            min_share: The minimum overlap as a fraction of each of the two panels.

        Returns:
            Pairs with `tin_a` < `tin_b`, their exact `shared_people`, `people_a` and `people_b`.
        """
        panel_size = col("cnt_bene_id")
        min_overlap = greatest(
            lit(min_shared), ceil(F.round(panel_size * min_share, 6))
        )
        sizes = self.sizes.where(panel_size >= min_shared).select(
            "tin", panel_size.alias("people"), min_overlap.alias("needed")
        )
        visits = lookup_join(self.visits, sizes, "tin", "left_semi")
        fanouts = self.visits.groupBy("bene_id").agg(count("*").alias("spread"))
        high_fanout_patients = materialize(
            fanouts.where(col("spread") > max_spread), "widespread"
        )

        if high_fanout_patients.isEmpty():
            overlaps = _sum_shared_people(_generate_low_fanout_pairs(visits))
        else:
            low_fanout_visits = lookup_join(
                visits, high_fanout_patients, "bene_id", "left_anti"
            )
            high_fanout_visits = materialize(
                lookup_join(visits, high_fanout_patients, "bene_id"),
                "widespread-visits",
            )
            candidates = _generate_low_fanout_pairs(low_fanout_visits).union(
                _generate_prefix_candidates(high_fanout_visits, sizes, max_spread)
            )
            overlaps = _add_high_fanout_counts(
                _sum_shared_people(candidates), high_fanout_visits, sizes
            )
        return (
            _join_pair_stats(overlaps.where(col("shared_people") >= min_shared), sizes)
            .where(_meets_min_overlap(col("shared_people")))
            .select(*PAIR_KEY, "shared_people", "people_a", "people_b")
        )


def tiled_join(
    left: DataFrame, right: DataFrame, key: list[str], block_size: int
) -> DataFrame:
    """Run a many-to-many join, splitting each key into tiles that are distributed across tasks.

    Both sides must have a `spread` column: the maximum row count for that key on either side.
    """
    num_blocks = ceil(col("spread") / block_size)

    def assign_tiles(df: DataFrame, hashed_col: str, replicated_col: str) -> DataFrame:
        bucketed = df.withColumn(hashed_col, pmod(xxhash64("*"), num_blocks))
        return bucketed.withColumn(
            replicated_col, explode(sequence(lit(0), num_blocks - 1))
        )

    # Without the hint, Spark would broadcast based on the pre-explode size and use few tasks.
    right = assign_tiles(right, "_column", "_row").drop("spread").hint("merge")
    joined = assign_tiles(left, "_row", "_column").join(
        right, [*key, "_row", "_column"]
    )
    return joined.drop("_row", "_column")


def _sum_shared_people(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*PAIR_KEY).agg(F.sum("shared_people").alias("shared_people"))


def _meets_min_overlap(overlap: Column) -> Column:
    return overlap >= greatest("needed_a", "needed_b")


def _suffix_columns(df: DataFrame, suffix: str, *common_cols: str) -> DataFrame:
    return df.toDF(
        *[name if name in common_cols else f"{name}_{suffix}" for name in df.columns]
    )


def _join_pair_stats(pairs: DataFrame, tin_stats: DataFrame) -> DataFrame:
    """Join materialized stats for both identifiers, handling skew from nationwide identifiers."""
    for side in "ab":
        pairs = lookup_join(
            pairs, _suffix_columns(tin_stats, side), f"tin_{side}", costly_rows=True
        )
    return pairs


def _generate_low_fanout_pairs(visits: DataFrame) -> DataFrame:
    """Generate pairs for each low-fanout patient, whose identifiers fit in a small array."""
    tins_by_patient = visits.groupBy("bene_id").agg(
        sort_array(collect_list("tin")).alias("tins")
    )
    subsequent_tins = F.slice("tins", col("position") + 2, size("tins"))
    exploded = tins_by_patient.select(
        "tins", posexplode("tins").alias("position", "tin_a")
    )
    return exploded.select(
        "tin_a", explode(subsequent_tins).alias("tin_b"), lit(1).alias("shared_people")
    )


def _generate_prefix_candidates(
    high_fanout_visits: DataFrame, sizes: DataFrame, block_size: int
) -> DataFrame:
    """Generate pairs that share a high-fanout patient after prefix filtering, with a zero count."""
    fanout_window = Window.partitionBy("tin").orderBy(desc("spread"), "bene_id")
    prefix_visits = (
        lookup_join(high_fanout_visits, sizes, "tin")
        .withColumn("place", row_number().over(fanout_window))
        .where(col("place") >= col("needed"))
    )
    left, right = (
        _suffix_columns(prefix_visits, side, "bene_id", "spread") for side in "ab"
    )
    return (
        tiled_join(left, right, ["bene_id"], block_size)
        .where(
            (col("tin_a") < col("tin_b"))
            & _meets_min_overlap(least("people_a", "people_b"))
        )
        .select(*PAIR_KEY, lit(0).alias("shared_people"))
    )


def _add_high_fanout_counts(
    overlaps: DataFrame, high_fanout_visits: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Add shared high-fanout patients to pairs that may qualify, probing from the smaller side."""
    tin_stats = sizes.join(
        high_fanout_visits.groupBy("tin").agg(count("*").alias("wide")), "tin", "left"
    )
    smaller_count = least("wide_a", "wide_b")
    candidates = _join_pair_stats(
        overlaps, materialize(tin_stats.fillna(0), "widespread-counts")
    )
    candidates = candidates.where(
        _meets_min_overlap(col("shared_people") + smaller_count)
    )
    candidates = materialize(candidates, "candidates")

    ordered_tins = when(col("wide_a") == smaller_count, array(*PAIR_KEY)).otherwise(
        array(*PAIR_KEY[::-1])
    )
    probe_pairs = candidates.where(smaller_count > 0).select(
        *PAIR_KEY, ordered_tins[0].alias("tin"), ordered_tins[1].alias("other")
    )
    probe_keys = lookup_join(probe_pairs, high_fanout_visits, "tin").select(
        *PAIR_KEY, col("other").alias("tin"), "bene_id"
    )
    matches = lookup_join(
        probe_keys, high_fanout_visits, ["tin", "bene_id"], "left_semi"
    ).select(*PAIR_KEY, lit(1))
    return _sum_shared_people(
        candidates.select(*PAIR_KEY, "shared_people").union(matches)
    )
