"""Encode high-fanout members (patients or providers) as bitmasks for pairwise matching.

A self-join on a member that appears in almost every group would be quadratic. Instead, each group
gets a bitmask of its high-fanout members, and groups with the same mask form a cohort. The number
of those members that two groups share is the bit count of the AND of their masks. Groups within a
cohort are interchangeable, so a best-match search only needs the top few from each cohort.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
)

from claimcloak.operators.frames import empty_frame, literal_frame
from claimcloak.operators.joins import lookup_join
from claimcloak.sinks.scratch import materialize

MASK_BITS = 63
# Above this many distinct masks, fall back to masking only the ten highest-fanout members.
MAX_COHORTS = 1 << 10


@dataclass(frozen=True)
class Cohorts:
    """Group-member pairs split into bitmasks and unmasked rows, preserving all overlaps.

    Attributes:
        remaining: Rows for unmasked members that are in multiple groups, with fanout in `spread`.
        of_holder: The `cohort` of each group that has at least one masked member.
        masks: The distinct cohort bitmasks.
    """

    remaining: DataFrame
    of_holder: DataFrame
    masks: list[int]

    @classmethod
    def of(
        cls, rows: DataFrame, group_col: str, member_col: str, max_spread: int
    ) -> Self:
        """Split materialized, distinct rows, masking only members with fanout over `max_spread`."""
        spark = rows.sparkSession
        fanouts = rows.groupBy(member_col).agg(count("*").alias("spread"))
        fanouts = materialize(fanouts.where(col("spread") > 1), "spreads")
        shared_rows = lookup_join(rows, fanouts, member_col)
        high_fanout = fanouts.where(col("spread") > max_spread).orderBy(
            desc("spread"), member_col
        )
        member_bits = [
            (row[member_col], 1 << i)
            for i, row in enumerate(high_fanout.take(MASK_BITS))
        ]
        if not member_bits:
            cohort_schema = rows.select(
                group_col, lit(0).cast("long").alias("cohort")
            ).schema
            return cls(shared_rows, empty_frame(spark, cohort_schema), [])

        schema = (
            f"{member_col} {rows.schema[member_col].dataType.simpleString()}, bit long"
        )
        for num_bits in (MASK_BITS, MAX_COHORTS.bit_length() - 1):
            bit_lookup = broadcast(literal_frame(spark, member_bits[:num_bits], schema))
            group_masks = (
                rows.join(bit_lookup, member_col)
                .groupBy(group_col)
                .agg(bit_or("bit").alias("cohort"))
            )
            group_cohorts = materialize(group_masks, "cohorts")
            masks = group_cohorts.select("cohort").distinct().take(MAX_COHORTS + 1)
            if len(masks) <= MAX_COHORTS:
                break
        return cls(
            shared_rows.join(bit_lookup, member_col, "left_anti"),
            group_cohorts,
            [row[0] for row in masks],
        )

    def attach(self, groups: DataFrame) -> DataFrame:
        """Add `cohort` to a DataFrame with one row per group; 0 means no masked members."""
        group_col = self.of_holder.columns[0]
        return groups.join(self.of_holder, group_col, "left").fillna({"cohort": 0})

    def with_overlapping(
        self, rows: DataFrame, cohort_col: str, output_col: str
    ) -> DataFrame:
        """Explode each row into one per cohort overlapping `cohort_col`, stored in `output_col`."""
        all_cohorts = explode(lit(self.masks).cast("array<long>"))
        return rows.withColumn(output_col, all_cohorts).where(
            count_shared_members(cohort_col, output_col) > 0
        )


def count_shared_members(left_col: str, right_col: str) -> Column:
    """Count the masked members shared by two cohort bitmask columns."""
    return bit_count(col(left_col).bitwiseAND(col(right_col))).cast("long")
