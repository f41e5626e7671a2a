"""Distinguish real affiliations from incidental billing, using declared enrollments as labels."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, log1p, zeroifnull

from claimcloak.models.training import cross_fit, fit_logistic, round_score
from claimcloak.operators.joins import lookup_join
from claimcloak.policy import DEFAULT_POLICY, Policy
from claimcloak.reporting import CONSOLE_REPORTER, Reporter
from claimcloak.sinks.scratch import materialize
from claimcloak.sources.discovery import Source
from claimcloak.sources.records import union_records

PAIR_KEY = ["npi", "tin"]


def score_affiliations(
    sources: Sequence[Source],
    enrollments: DataFrame,
    num_folds: int = 3,
    policy: Policy = DEFAULT_POLICY,
    reporter: Reporter = CONSOLE_REPORTER,
) -> DataFrame:
    """Return the `enrolled` label and a `score` for each observed provider-organisation pair.

    Scores use claim features only and are out-of-fold: the model is trained without that provider's
    enrollments. A high score without an enrollment suggests a missing directory entry.
    """
    features = build_pair_features(sources, policy)
    labels = enrollments.select(
        "npi", col("ein").alias("tin"), lit(True).alias("enrolled")
    )
    examples = materialize(
        features.join(labels.distinct(), PAIR_KEY, "left").fillna({"enrolled": False}),
        "examples",
    )
    fit_fn = partial(
        fit_logistic, features=features.drop(*PAIR_KEY).columns, outcome="enrolled"
    )
    predictions = cross_fit(examples, "npi", num_folds, fit_fn, "chance")
    score = round_score(col("chance"))
    scores = materialize(predictions.select(*PAIR_KEY, "enrolled", score), "scores")

    if reporter.enabled and not scores.isEmpty():
        labelled = scores.withColumn("label", col("enrolled").cast("double"))
        auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled)
        reporter.note(f"Area under the ROC curve on held-out providers: {auc:.3f}.")
    return scores


def build_pair_features(
    sources: Sequence[Source], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build features per pair from its volume, its NPI and TIN totals, and its source columns."""
    records = union_records(sources, "npi", "clm_thru_dt", "table_name", "column_name")
    source_filters = [
        (col("table_name") == source.table_name) & (col("column_name") == column)
        for source in sources
        for column in source.id_columns
    ]
    # The shares sum to one, so drop the first as redundant.
    share_filters = {
        f"source_{i}_share": cond for i, cond in enumerate(source_filters) if i
    }
    # Pre-aggregate by patient so there is only one large shuffle and hot pairs can't skew it.
    patient_stats = (
        records.where(policy.is_organisation() & col("npi").isNotNull())
        .groupBy(*PAIR_KEY, "bene_id")
        .agg(
            count("*").alias("records"),
            F.min("clm_thru_dt").alias("first_dt"),
            F.max("clm_thru_dt").alias("last_dt"),
            *[count_if(cond).alias(name) for name, cond in share_filters.items()],
        )
    )
    pair_stats = materialize(
        patient_stats.groupBy(*PAIR_KEY).agg(
            count("bene_id").alias("people"),
            F.sum("records").alias("records"),
            zeroifnull(datediff(F.max("last_dt"), F.min("first_dt"))).alias("days"),
            *[(F.sum(name) / F.sum("records")).alias(name) for name in share_filters],
        ),
        "pairs",
    )
    enriched = pair_stats
    for key in PAIR_KEY:
        totals = pair_stats.groupBy(key).agg(
            F.sum("people").alias(f"{key}_people"), count("*").alias(f"{key}_pairs")
        )
        enriched = lookup_join(enriched, materialize(totals, "totals"), key)

    count_cols = [
        "people",
        "records",
        "days",
        "npi_people",
        "npi_pairs",
        "tin_people",
        "tin_pairs",
    ]
    return enriched.select(
        *PAIR_KEY,
        *[log1p(name).alias(f"log_{name}") for name in count_cols],
        (col("people") / (col("npi_people") + 1)).alias("share_of_provider"),
        (col("people") <= 1).cast("double").alias("single_person"),
        *share_filters,
    )
