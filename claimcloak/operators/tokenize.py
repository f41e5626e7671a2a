"""Tokenise an identifier list and derive views and coverage metrics from the result."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bround,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
)

from claimcloak.errors import TokenCollisionError
from claimcloak.functions.identifiers import failure_reason
from claimcloak.functions.tokens import Tokenizer
from claimcloak.operators.ranking import by_volume

EXAMPLE_ROWS = 5
PREVIEW_ROWS = 10
TOP_ROWS = 10


def with_tokens(id_list: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenise `tin` into `vtin`. Rows that can't be tokenised are kept with a null token."""
    return id_list.withColumn("vtin", tokenizer.token(col("tin")))


def with_token_outcomes(id_list: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Set `vtin` and `outcome` (`token`, `null_result` or an error) from one tokenizer call."""
    attempts_df = id_list.withColumn("_attempt", tokenizer.attempt(col("tin")))
    result_cols = {name: col("_attempt")[name] for name in ("vtin", "outcome")}
    return attempts_df.withColumns(result_cols).drop("_attempt")


def tokenized(token_list: DataFrame) -> DataFrame:
    """Return the rows with a non-null token."""
    return token_list.where(col("vtin").isNotNull())


def get_token_failures(token_list: DataFrame) -> DataFrame:
    """Return the rows with a null token, along with the failure reason."""
    return token_list.where(col("vtin").isNull()).select(
        "tin", failure_reason(col("tin")).alias("reason"), "cnt_bene_id", "cnt_clm_id"
    )


def build_crosswalk(token_list: DataFrame) -> DataFrame:
    """Return the restricted identifier-to-token mapping, sorted by identifier."""
    return tokenized(token_list).select("tin", "vtin").orderBy("tin")


def get_top_tokenized(token_list: DataFrame, limit: int = TOP_ROWS) -> DataFrame:
    """Return the tokenised rows with the highest beneficiary counts."""
    return by_volume(tokenized(token_list)).limit(limit)


def preview(token_list: DataFrame) -> DataFrame:
    """Return the first rows and the first tokenised examples, labelled by a `preview` column."""
    head_df = token_list.orderBy("tin").limit(PREVIEW_ROWS)
    examples_df = tokenized(token_list).orderBy("tin").limit(EXAMPLE_ROWS)
    return head_df.select(lit("rows").alias("preview"), "*").unionByName(
        examples_df.select(lit("examples").alias("preview"), "*")
    )


def coverage(token_list: DataFrame) -> DataFrame:
    """Return one row with the total, tokenised and failed row counts and the success rate."""
    counts_df = token_list.agg(
        count("*").alias("total_records"),
        count("vtin").alias("non_null_vtins"),
        count_if(col("vtin").isNull()).alias("null_vtins"),
    )
    return counts_df.withColumn(
        "success_pct", _percent(col("non_null_vtins"), col("total_records"))
    )


def require_unique_tokens(rows: DataFrame, columns: Sequence[str] = ("vtin",)) -> None:
    """Raise `TokenCollisionError` on duplicate tokens. Expects one row per identifier."""
    collision_count = max(
        rows.agg(*[count(name) - count_distinct(name) for name in columns]).first()
    )
    if collision_count:
        raise TokenCollisionError(
            f"{collision_count} identifiers repeat the token of another. Use a larger modulus."
        )


def _percent(numerator: Column, denominator: Column) -> Column:
    """Return a percentage rounded half-even to one decimal. Decimal division keeps ties exact."""
    percentage = try_divide(numerator.cast("decimal(19,0)") * 100, denominator)
    return bround(percentage, 1).cast("double")
