"""Predict each provider's specialty from the services that they bill."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, collect_set

from claimcloak.models.service_mix import count_lines_by_family
from claimcloak.models.training import build_constant_model, cross_fit
from claimcloak.reporting import CONSOLE_REPORTER, Reporter
from claimcloak.sinks.scratch import materialize

PREDICTION = "predicted_specialty"


def predict_specialties(
    lines: DataFrame,
    providers: DataFrame,
    num_folds: int = 4,
    reporter: Reporter = CONSOLE_REPORTER,
) -> DataFrame:
    """Return each billing provider's registered `specialty` and `predicted_specialty`.

    Predictions are out-of-fold, from a naive Bayes model trained without that provider's entry.
    They can both impute missing specialties and, where they disagree, flag stale entries.
    """
    service_mix, _ = count_lines_by_family(
        lines.dropna(subset=["npi", "service_cd"]), "npi"
    )
    examples = materialize(
        providers.join(service_mix, "npi").select(
            "npi", "specialty", array_to_vector("family_lines").alias("features")
        ),
        "examples",
    )
    predicted = cross_fit(
        examples, "npi", num_folds, _fit_naive_bayes, PREDICTION
    ).drop("features")
    predicted = materialize(predicted, "specialties")

    is_correct = col("specialty") == col(PREDICTION)
    accuracy = predicted.agg(avg(is_correct.cast("int"))).first()[0]
    if accuracy is not None:
        reporter.note(f"Accuracy on held-out providers: {accuracy:.1%}.")
    return predicted


def _fit_naive_bayes(examples: DataFrame) -> PipelineModel:
    labelled = examples.where(col("specialty").isNotNull())
    specialties = sorted(labelled.agg(collect_set("specialty")).first()[0])
    if len(specialties) < 2:
        # Hex-encode the name so that it is always a safe SQL literal.
        literal = f"X'{specialties[0].encode().hex()}'" if specialties else "NULL"
        return build_constant_model(f"CAST({literal} AS STRING) AS {PREDICTION}")
    stages = [
        StringIndexerModel.from_labels(
            specialties, inputCol="specialty", outputCol="label"
        ),
        NaiveBayes(modelType="multinomial", rawPredictionCol="", probabilityCol=""),
        IndexToString(inputCol="prediction", outputCol=PREDICTION, labels=specialties),
    ]
    # Drop the label indexer, which is only needed for training.
    return PipelineModel(Pipeline(stages=stages).fit(labelled).stages[1:])
