"""Service-mix features: billed line counts per service family for providers and organisations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    map_from_entries,
    map_keys,
    struct,
    substring,
    transform,
    zeroifnull,
)

from claimcloak.sinks.scratch import materialize


def service_family(code: Column) -> Column:
    """Return the service family, which is the first character of the service code."""
    return substring(code, 1, 1)


def count_lines_by_family(lines: DataFrame, key: str) -> tuple[DataFrame, list[str]]:
    """Count lines per service family for each value of `key`.

    Returns:
        One row per key with the array `family_lines`, and the families in the array's order.
        Families are single characters, so the alphabet size bounds the length of both.
    """
    counts = lines.groupBy(
        key, service_family(col("service_cd")).alias("family")
    ).count()
    by_family = map_from_entries(collect_list(struct("family", "count")))
    service_mix = materialize(
        counts.groupBy(key).agg(by_family.alias("by_family")), "service-mix"
    )
    observed_families = service_mix.select(
        explode(map_keys("by_family")).alias("family")
    )
    families = sorted(observed_families.agg(collect_set("family")).first()[0])
    family_array = lit(families).cast("array<string>")
    count_array = transform(
        family_array, lambda family: zeroifnull(col("by_family")[family])
    )
    return service_mix.select(key, count_array.alias("family_lines")), families
