"""Find pairs of organisations that share patients."""

from math import floor

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimcloak.operators.overlap import MAX_FANOUT, PatientPanels
from claimcloak.policy import DEFAULT_POLICY, Policy


def find_shared_patient_pairs(
    records: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return organisation pairs whose shared patient count exceeds the suppression threshold."""
    panels = PatientPanels.of(records.where(policy.is_organisation()))
    return panels.overlapping_pairs(min_shared=policy.threshold + 1)


def find_similar_panels(
    records: DataFrame,
    min_similarity: float = 0.5,
    policy: Policy = DEFAULT_POLICY,
    max_spread: int = MAX_FANOUT,
) -> DataFrame:
    """Return all pairs of listed identifiers whose patient panels have a high Jaccard similarity.

    Such a pair may be one organisation published twice. The search is exact: a qualifying pair
    shares at least `min_similarity` of each panel, which also bounds the ratio of their sizes.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1.")
    min_panel_size = policy.threshold + 1
    min_shared = max(
        1, floor(2 * min_panel_size * min_similarity / (1 + min_similarity))
    )
    overlap = col("shared_people")
    similarity = overlap / (col("people_a") + col("people_b") - overlap)
    return (
        PatientPanels.of(records.where(~policy.is_sentinel()))
        .where(policy.is_large())
        .overlapping_pairs(min_shared, max_spread, min_share=min_similarity)
        .select("tin_a", "tin_b", similarity.alias("similarity"))
        .where(col("similarity") >= min_similarity)
    )
