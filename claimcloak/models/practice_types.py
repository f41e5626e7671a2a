"""Cluster organisations into practice types by service mix."""

from collections.abc import Iterator
from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    least,
    lit,
    rint,
    sqrt,
    transform,
    zip_with,
)

from claimcloak.errors import ReleaseError
from claimcloak.models.service_mix import count_lines_by_family
from claimcloak.operators.counts import count_people
from claimcloak.operators.joins import lookup_join
from claimcloak.policy import DEFAULT_POLICY, Policy
from claimcloak.sinks.database import Database
from claimcloak.sinks.scratch import materialize

TYPES_TABLE = "practice_types"
PROFILES_PER_PARTITION = 50_000
MIN_PARTITIONS = 8
MAX_STARTS = 10
FIRST_ITERATIONS = 50
# Convergence requires this fraction of organisations to be assigned to their nearest centroid.
MIN_SETTLED_SHARE = 0.98
# Shares quantized to this scale sum exactly, so task order can't change the centroids.
QUANTIZATION_SCALE = 2.0**20


def cluster_practices(
    lines: DataFrame, database: Database, k: int = 12, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Assign each listed biller a k-means `practice_type` and its `distance` from the centroid.

    A profile is the share of an organisation's lines in each service family. Each cluster's size
    and mean profile are written to the `practice_types` table.

    Raises:
        ReleaseError: If no attempt converges with every cluster non-empty. Nothing is saved.
    """
    coded_lines = lines.withColumnRenamed("tax_num", "tin").where(
        col("service_cd") != ""
    )
    service_mix, families = count_lines_by_family(coded_lines, "tin")
    profiles = materialize(
        service_mix.join(
            count_people(coded_lines).where(policy.is_listed()), "tin", "left_semi"
        )
        .withColumn("line_count", _array_sum(col("family_lines")).cast("bigint"))
        .withColumn(
            "profile", transform("family_lines", lambda n: n / col("line_count"))
        )
        .withColumn(
            "on_grid",
            transform(
                "profile",
                lambda share: rint(share * QUANTIZATION_SCALE) / QUANTIZATION_SCALE,
            ),
        ),
        "profiles",
    )
    means = [avg(col("profile")[i]) for i in range(len(families))]
    for clustered, expected_k in _iter_clusterings(profiles, k):
        cluster_stats = clustered.groupBy("practice_type").agg(
            count("*").alias("tins"),
            lit(families).cast("array<string>").alias("families"),
            array(*means).cast("array<double>").alias("mean_profile"),
        )
        cluster_stats = materialize(cluster_stats, "practice-types")
        centroids = [row.mean_profile for row in cluster_stats.collect()]
        assigned = lookup_join(clustered, cluster_stats, "practice_type")
        assigned = assigned.withColumn(
            "distance", _euclidean_distance(col("mean_profile"))
        )
        if (
            len(centroids) == expected_k
            and _converged_fraction(assigned, centroids) >= MIN_SETTLED_SHARE
        ):
            database.replace(TYPES_TABLE, cluster_stats)
            return assigned.select("tin", "line_count", "practice_type", "distance")
    raise ReleaseError(
        f"None of {MAX_STARTS} starts settled into {expected_k} practice types."
    )


def _iter_clusterings(profiles: DataFrame, k: int) -> Iterator[tuple[DataFrame, int]]:
    """Yield clustered profiles and the expected cluster count, raising `maxIter` each attempt."""
    weighted = materialize(profiles.groupBy("on_grid").count(), "distinct-profiles")
    num_distinct = weighted.count()
    if not num_distinct:
        yield profiles.withColumn("practice_type", lit(0)), 0
        return
    # Seeded initialization samples by position, so partitioning and order must be deterministic.
    num_partitions = max(MIN_PARTITIONS, ceil(num_distinct / PROFILES_PER_PARTITION))
    partitioned = weighted.repartition(num_partitions, "on_grid").sortWithinPartitions(
        "on_grid"
    )
    for attempt in range(MAX_STARTS):
        kmeans = KMeans(
            k=k,
            seed=attempt,
            initSteps=2 + attempt,
            maxIter=FIRST_ITERATIONS * (1 + attempt),
            tol=1e-4 / 10**attempt,
            weightCol="count",
            predictionCol="practice_type",
        )
        model = kmeans.fit(_with_features(partitioned))
        yield model.transform(_with_features(profiles)), min(k, num_distinct)


def _converged_fraction(assigned: DataFrame, centroids: list[list[float]]) -> float:
    if len(centroids) < 2:
        return 1.0
    min_distance = least(
        *[_euclidean_distance(lit(centroid)) for centroid in centroids]
    )
    return assigned.agg(avg((col("distance") <= min_distance).cast("int"))).first()[0]


def _euclidean_distance(centroid: Column) -> Column:
    squared_diffs = zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
    return sqrt(_array_sum(squared_diffs))


def _with_features(rows: DataFrame) -> DataFrame:
    return rows.withColumn("features", array_to_vector("on_grid"))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
