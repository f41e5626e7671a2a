"""Sample people along with all their claims for trial runs of a release."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, shiftrightunsigned, xxhash64

from claimcloak.operators.frames import union_all
from claimcloak.sinks.database import Database


def is_sampled(person_id: Column, fraction: float, seed: int) -> Column:
    """Return whether a person is in the sample, based on a hash of the ID and seed.

    Sampling is consistent across tables and reruns without a join. For a given seed, a larger
    sample is a superset of a smaller one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("The fraction must be between 0 and 1.")
    # Cast the ID to string so that its hash doesn't depend on the column's integer type.
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), person_id.cast("string")), 11) / 2**53
    )
    return person_id.isNotNull() & (uniform < fraction)


def save_sample(
    tables: Mapping[str, DataFrame], database: Database, fraction: float, seed: int = 0
) -> dict[str, DataFrame]:
    """Filter each table to the sampled people and save it with the same name and schema."""
    in_sample = is_sampled(col("bene_id"), fraction, seed)
    return database.replace_each(
        {name: df.where(in_sample) for name, df in tables.items()}
    )


def count_rows_per_person(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per person in each table, using the mapping's keys as output column names."""
    combined = union_all(
        df.select("bene_id", lit(name).alias("origin")) for name, df in tables.items()
    )
    return combined.groupBy("bene_id").agg(
        *[count_if(col("origin") == name).alias(name) for name in tables]
    )
