"""Forecast from first-quarter data which identifiers will be listed for the full year."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, log1p, when

from claimcloak.functions.identifiers import is_well_formed
from claimcloak.functions.periods import in_year
from claimcloak.models.training import fit_logistic, round_score
from claimcloak.policy import DEFAULT_POLICY, Policy
from claimcloak.sinks.scratch import materialize
from claimcloak.sinks.versions import VersionedFolder

FEATURES = [
    "progress",
    "log_people",
    "log_records",
    "first_day",
    "last_day",
    "well_formed",
]


def train_listing_model(
    records: DataFrame, year: int, model_dir: str, policy: Policy = DEFAULT_POLICY
) -> None:
    """Train on a complete year and save the model as a new version in `model_dir`."""
    candidates = build_first_quarter_features(records, year, policy).where(
        ~policy.is_large("early_people")
    )
    model = fit_logistic(materialize(candidates, "examples"), FEATURES, "listed")
    with VersionedFolder(records.sparkSession, model_dir).new_version() as path:
        model.save(path)


def forecast(
    records: DataFrame, year: int, model_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Score a year's first-quarter records with the saved model. `listed` is the outcome to date.

    Identifiers that already exceed the threshold get a probability of 1.
    """
    model = PipelineModel.load(
        VersionedFolder(records.sparkSession, model_dir).current_path()
    )
    probability = when(policy.is_large("early_people"), 1.0).otherwise(col("chance"))
    predictions = model.transform(build_first_quarter_features(records, year, policy))
    return predictions.select("tin", "early_people", "listed", round_score(probability))


def build_first_quarter_features(
    records: DataFrame, year: int, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build features per identifier from records with both service and load dates in Q1.

    Only the `listed` label uses data from the rest of the year.
    """
    q1_start = date(year, 1, 1)
    q1_end = date(year, 3, 31)
    service_dt = col("clm_thru_dt")
    load_dt = col("load_ts").cast("date")
    in_q1 = service_dt.between(q1_start, q1_end) & load_dt.between(q1_start, q1_end)
    scaled_day = when(
        in_q1, datediff(service_dt, lit(q1_start)) / (q1_end - q1_start).days
    )
    tin_stats = (
        records.where(in_year(service_dt, year) & ~policy.is_sentinel())
        .groupBy("tin", "bene_id")
        .agg(
            count_if(in_q1).alias("records"),
            F.min(scaled_day).alias("first_day"),
            F.max(scaled_day).alias("last_day"),
        )
        .groupBy("tin")
        .agg(
            count("bene_id").alias("cnt_bene_id"),
            count(when(col("records") > 0, col("bene_id"))).alias("early_people"),
            F.sum("records").alias("records"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
    )
    return tin_stats.where(col("records") > 0).select(
        "tin",
        "early_people",
        policy.is_large().alias("listed"),
        (col("early_people") / (policy.threshold + 1)).alias("progress"),
        log1p("early_people").alias("log_people"),
        log1p("records").alias("log_records"),
        "first_day",
        "last_day",
        is_well_formed(col("tin")).alias("well_formed"),
    )
