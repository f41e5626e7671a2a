"""Detect shared placeholder identifiers by scoring anomalies in their billing patterns.

A real organisation has its own providers, a home region and returning patients. A placeholder,
entered by many offices that lack an identifier, collects one-off claims from unrelated sources.
The model fits a size-adjusted baseline on the identifiers themselves, and scores how far each one
deviates from it towards placeholder behaviour. The identifier's text is not a feature, so the
model also detects placeholders that look like real identifiers.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    greatest,
    least,
    lit,
    log,
    regr_avgx,
    regr_avgy,
    regr_r2,
    regr_slope,
    sqrt,
    struct,
    try_divide,
    var_pop,
    zeroifnull,
)

from claimcloak.operators.counts import count_panel_sizes, patient_panels
from claimcloak.operators.frames import union_all
from claimcloak.operators.joins import lookup_join
from claimcloak.operators.ranking import with_rank
from claimcloak.policy import DEFAULT_POLICY, Policy
from claimcloak.sinks.scratch import materialize

# Each feature ranges from about 0 for a self-contained practice to about 1 for a placeholder.
FEATURES = [
    "providers_per_claim",
    "people_per_claim",
    "outside_billing",
    "patient_scatter",
    "provider_scatter",
    "specialty_scatter",
]
# Floor on the residual standard deviation, so near-constant features don't inflate tiny residuals.
MIN_RESIDUAL_SCALE = 0.05
# With this many patients and claims, a score is shrunk to sqrt(1/2) of its full value.
PRIOR_WEIGHT = 10
# Identifiers scoring below this are treated as real organisations when refitting the baseline.
MAX_INLIER_SCORE = 1.0


def rank_placeholders(
    records: DataFrame,
    members: DataFrame,
    providers: DataFrame,
    min_score: float = 1.8,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Rank identifiers that are large enough to publish by descending anomaly score.

    Returns:
        One row per `tin`: its patient and claim counts and features; `score`, the mean deviation
        from the baseline in standard deviations; `score_rank`; `is_sentinel` for already excluded
        values, included for comparison; and `is_candidate` for others that reach `min_score`.
    """
    features = materialize(
        build_billing_features(records, members, providers, policy), "traits"
    )
    # Unknown placeholders would bias the baseline, so refit it after removing the outliers found
    # by the first fit.
    inliers = features.where(~policy.is_sentinel())
    inliers = inliers.where(_anomaly_score(inliers) < MAX_INLIER_SCORE)
    scored = features.withColumn("score", F.round(_anomaly_score(inliers), 3))
    return (
        with_rank(scored, "score", "score_rank")
        .withColumn("is_sentinel", policy.is_sentinel())
        .withColumn("is_candidate", (col("score") >= min_score) & ~col("is_sentinel"))
        .orderBy("score_rank", "tin")
    )


def build_billing_features(
    records: DataFrame,
    members: DataFrame,
    providers: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute `FEATURES` for identifiers above the threshold; features without data are null."""
    pairs = materialize(
        records.dropna(subset="npi").groupBy("tin", "npi").count(), "posts"
    )
    workloads = materialize(
        pairs.groupBy("npi").agg(F.sum("count").alias("workload")), "workloads"
    )
    provider_stats = (
        lookup_join(pairs, workloads, "npi")
        .groupBy("tin")
        .agg(
            F.count("*").alias("providers"),
            (1 - F.sum("count") / F.sum("workload")).alias("outside_billing"),
        )
    )
    tin_providers = lookup_join(pairs, providers, "npi")
    panels = materialize(patient_panels(records), "panels")
    claim_counts = records.groupBy("tin").agg(
        count_distinct("clm_id").alias("cnt_clm_id")
    )
    impurities = _compute_gini_impurity(
        patient_scatter=lookup_join(panels, members, "bene_id").select(
            "tin", "state_cd"
        ),
        provider_scatter=tin_providers.select("tin", "state_cd"),
        specialty_scatter=tin_providers.select("tin", "specialty"),
    )
    return (
        count_panel_sizes(panels)
        .where(policy.is_large())
        .join(claim_counts, "tin")
        .join(provider_stats, "tin", "left")
        .join(impurities, "tin", "left")
        .withColumn("providers_per_claim", _per_claim_ratio("providers"))
        .withColumn("people_per_claim", _per_claim_ratio("cnt_bene_id"))
        .select("tin", "cnt_bene_id", "cnt_clm_id", *FEATURES)
    )


def _per_claim_ratio(count_col: str) -> Column:
    """Return the count per claim, capped at 1 as multi-patient claims are a separate data error."""
    return col(count_col) / greatest(count_col, "cnt_clm_id")


def _compute_gini_impurity(**categories: DataFrame) -> DataFrame:
    """Compute, per identifier and feature, the probability that two rows differ in category."""
    stacked = union_all(
        df.toDF("tin", "category").withColumn("trait", lit(feature))
        for feature, df in categories.items()
    )
    count = col("count").cast("double")
    match_prob = try_divide(
        F.sum(count * (count - 1)), F.sum(count) * (F.sum(count) - 1)
    )
    category_counts = (
        stacked.dropna(subset="category").groupBy("tin", "trait", "category").count()
    )
    return (
        category_counts.groupBy("tin")
        .pivot("trait", list(categories))
        .agg(1 - match_prob)
    )


def _anomaly_score(inliers: DataFrame) -> Column:
    """Return the mean standardized residual, shrunk towards zero for small, noisy samples."""
    residuals = _standardized_residuals(inliers)
    sample_size = least("cnt_bene_id", "cnt_clm_id")
    shrinkage = sqrt(sample_size / (sample_size + PRIOR_WEIGHT))
    return shrinkage * reduce(add, residuals) / len(residuals)


def _standardized_residuals(inliers: DataFrame) -> list[Column]:
    """Regress each feature on log patient count and return standardized residual expressions."""
    log_size = log("cnt_bene_id")
    fits = inliers.agg(
        *[
            struct(
                regr_avgx(name, log_size).alias("mean_size"),
                regr_avgy(name, log_size).alias("mean"),
                zeroifnull(regr_slope(name, log_size)).alias("slope"),
                (var_pop(name) * (1 - zeroifnull(regr_r2(name, log_size)))).alias(
                    "variance"
                ),
            ).alias(name)
            for name in FEATURES
        ]
    ).first()

    residuals = []
    for name, fit in fits.asDict().items():
        expected = lit(fit.mean) + fit.slope * (log_size - lit(fit.mean_size))
        stddev = max(fit.variance or 0.0, MIN_RESIDUAL_SCALE**2) ** 0.5
        residuals.append(zeroifnull((col(name) - expected) / stddev))
    return residuals
