"""Shared helpers for supervised models: logistic regression and out-of-fold scoring."""

from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod, xxhash64

from claimcloak.concurrency import map_concurrently
from claimcloak.operators.frames import union_all
from claimcloak.sinks.scratch import cached

# Floating-point sums vary slightly with task completion order. Rounding hides that noise.
SCORE_DIGITS = 6
# The L2 penalty is weighted like a few examples, so it stabilizes small training sets and decays
# on large ones. Its floor keeps the fit solvable when features are collinear.
PRIOR_EXAMPLES = 3
MIN_PENALTY = 1e-4


def fit_logistic(
    examples: DataFrame, features: Sequence[str], outcome: str
) -> PipelineModel:
    """Fit a logistic regression that outputs the probability of a boolean outcome as `chance`.

    Iteratively reweighted least squares needs a few passes where gradient methods need dozens. If
    the training set is empty or has only one class, the model predicts the smoothed base rate.
    """
    total, positives = examples.agg(count("*"), count_if(outcome)).first()
    if positives in (0, total):
        return build_constant_model(
            f"CAST({(positives + 1) / (total + 2)} AS DOUBLE) AS chance"
        )
    penalty = max(PRIOR_EXAMPLES / total, MIN_PENALTY)
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=penalty, tol=1e-3, predictionCol="chance"
    )
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    label = col(outcome).cast("double").alias("label")
    with cached(
        assembler.transform(examples).select("features", label)
    ) as training_data:
        return PipelineModel([assembler, regression.fit(training_data)])


def build_constant_model(expression: str) -> PipelineModel:
    """Build a fallback model that adds a constant column from an aliased SQL expression."""
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {expression} FROM __THIS__")]
    )


def round_score(probability: Column) -> Column:
    """Round a probability for reproducibility across runs and alias it as `score`."""
    return F.round(probability, SCORE_DIGITS).alias("score")


def cross_fit(
    examples: DataFrame,
    group_col: str,
    num_folds: int,
    fit_fn: Callable[[DataFrame], Transformer],
    output_col: str,
) -> DataFrame:
    """Add out-of-fold predictions as `output_col`, using a grouped k-fold split.

    Args:
        examples: Materialized rows with features and labels.
        group_col: The column whose rows are held out together, such as the provider ID.
        num_folds: The number of folds. Their models are trained concurrently.
        fit_fn: Fits a model on the training rows.
        output_col: The prediction column that the models add.
    """
    fold = pmod(xxhash64(group_col), lit(num_folds))

    def predict_fold(index: int) -> DataFrame:
        model = fit_fn(examples.where(fold != index))
        return model.transform(examples.where(fold == index)).select(
            *examples.columns, output_col
        )

    return union_all(
        map_concurrently(examples.sparkSession, predict_fold, range(num_folds))
    )
