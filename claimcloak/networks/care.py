"""Cluster organisations into local care networks so suppressed ones can be reported in aggregate.

Uses affinity clustering (Bateni et al., NeurIPS 2017) on shared patients. First, every organisation
merges with its nearest neighbour. Then each network whose pool of suppressed members is still too
small to publish merges with its nearest network, preferring one that has a pool, until no such
network has a neighbour. The metric is cosine similarity: shared patients over the geometric mean
of the two sizes. A national laboratory that shares a few patients with every organisation
therefore has low similarity to all of them.

Sizes and overlaps are distinct patient counts, recomputed for each network on every iteration.
Ties are broken by the smallest identifier.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
)

from claimcloak.functions.tokens import Tokenizer
from claimcloak.operators.cohorts import Cohorts, count_shared_members
from claimcloak.operators.components import connected_components
from claimcloak.operators.joins import lookup_join
from claimcloak.operators.overlap import MAX_FANOUT, PatientPanels, tiled_join
from claimcloak.operators.ranking import first_per_key
from claimcloak.policy import DEFAULT_POLICY, Policy
from claimcloak.sinks.scratch import materialize


def build_care_networks(
    records: DataFrame, policy: Policy = DEFAULT_POLICY, max_spread: int = MAX_FANOUT
) -> DataFrame:
    """Assign every organisation with a known patient to a care network.

    Patients in more than `max_spread` networks are compared as `Cohorts`. This affects only the
    query plan, not the result.

    Returns:
        One row per `tin`: its `cnt_bene_id`; `network_tin`, the network's smallest identifier;
        `network_size` and `network_people`; `pooled_people`, the distinct patient count of the
        network's suppressed members; and `reportable`, whether that count may be published.
    """
    panels = PatientPanels.of(records.where(policy.is_organisation()))
    members = panels.sizes.withColumn("network", col("tin"))
    patients = lookup_join(panels.visits, members, "tin").select(
        "network", "bene_id", (~policy.is_large()).alias("pooled")
    )
    networks = _summarize_networks(members, patients)
    needs_merge = lit(True)
    has_empty_pool = lit(False)
    while not networks.where(needs_merge).isEmpty():
        flagged = networks.withColumns(
            {"seeks": needs_merge, "adds_nothing": has_empty_pool}
        )
        merge_edges = _find_closest_partners(
            patients.drop("pooled"), flagged, max_spread
        )
        components = connected_components(merge_edges, "network", "partner")
        if components.isEmpty():
            break
        members = materialize(_relabel_networks(members, components), "network-members")
        patients = _relabel_networks(patients, components).groupBy("network", "bene_id")
        patients = materialize(
            patients.agg(bool_or("pooled").alias("pooled")), "network-people"
        )
        networks = _summarize_networks(members, patients)
        # Merging with a network that has no suppressed members would not raise the pooled count.
        has_empty_pool = col("pooled_people") == 0
        needs_merge = ~has_empty_pool & ~policy.is_large("pooled_people")
    enriched = lookup_join(members, networks, "network").drop("network")
    return enriched.withColumn("reportable", policy.is_large("pooled_people"))


def build_pooled_release(
    networks: DataFrame, tokenizer: Tokenizer, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return publishable counts of suppressed `organisations` and patients per reportable network.

    Network tokens use a separate key. With the release key, a network's token would equal the
    token of the member whose identifier it uses.
    """
    return (
        networks.where(col("reportable") & ~policy.is_large())
        .groupBy("network_tin", "pooled_people")
        .agg(count("*").alias("organisations"))
        .withColumn("network_key", tokenizer.recipient_key(lit("care networks")))
        .select(
            tokenizer.token_under("network_key", col("network_tin")).alias(
                "network_vtin"
            ),
            "organisations",
            col("pooled_people").alias("cnt_bene_id"),
        )
    )


def _find_closest_partners(
    patients: DataFrame, networks: DataFrame, max_spread: int
) -> DataFrame:
    """Find the nearest `partner` sharing a patient, if any, for each `network` needing a merge."""
    cohorts = Cohorts.of(patients, "network", "bene_id", max_spread)
    if cohorts.masks:
        networks = materialize(cohorts.attach(networks), "network-cohorts")
    else:
        networks = networks.withColumn("cohort", lit(0))
    to_merge = networks.where("seeks").select("network", "cohort")
    partners = networks.withColumnsRenamed(
        {"network": "partner", "cohort": "partner_cohort"}
    )
    cohort_overlap = count_shared_members("cohort", "partner_cohort")

    network_patients = lookup_join(cohorts.remaining, to_merge, "network")
    partner_patients = cohorts.remaining.withColumnRenamed("network", "partner")
    shared_patients = tiled_join(
        network_patients, partner_patients, ["bene_id"], max_spread
    )
    overlap_counts = shared_patients.groupBy("network", "cohort", "partner").count()
    candidates = (
        lookup_join(overlap_counts, partners, "partner", costly_rows=True)
        .withColumn("shared_people", col("count") + cohort_overlap)
        .drop("count")
    )
    if cohorts.masks:
        # Keep two candidates per cohort, since a network can't be its own partner.
        order_cols = ["adds_nothing", "network_people", "network_tin"]
        top_partners = first_per_key(partners, ["partner_cohort"], order_cols, 2)
        matches = cohorts.with_overlapping(top_partners, "partner_cohort", "cohort")
        matches = _select_closest(
            matches.withColumn("shared_people", cohort_overlap), "cohort", 2
        )
        candidates = candidates.unionByName(to_merge.join(broadcast(matches), "cohort"))
    return _select_closest(
        candidates.where(col("network") != col("partner")), "network"
    )


def _select_closest(candidates: DataFrame, key: str, n: int = 1) -> DataFrame:
    """Return the top `n` candidates per key by similarity, preferring those with a pool.

    A network's own size is constant across its candidates, so it is omitted. Comparing squared
    similarities keeps ties exact.
    """
    similarity = F.pow("shared_people", 2) / col("network_people")
    return first_per_key(
        candidates, [key], ["adds_nothing", desc(similarity), "network_tin"], n
    )


def _relabel_networks(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each row's `network` with the ID of the network that it merged into, if any."""
    joined = lookup_join(df, components.toDF("network", "merged"), "network", "left")
    return joined.withColumn("network", coalesce("merged", "network")).select(
        *df.columns
    )


def _summarize_networks(members: DataFrame, patients: DataFrame) -> DataFrame:
    member_stats = members.groupBy("network").agg(
        F.min("tin").alias("network_tin"), count("*").alias("network_size")
    )
    patient_counts = patients.groupBy("network").agg(
        count("*").alias("network_people"), count_if("pooled").alias("pooled_people")
    )
    return materialize(member_stats.join(patient_counts, "network"), "networks")
