"""Stage two: generate a keyed token for each listed identifier and report token coverage."""

from dataclasses import dataclass
from fractions import Fraction
from typing import Any, Self

from pyspark.sql import DataFrame

from claimcloak.errors import TokenFunctionError
from claimcloak.functions.tokens import (
    FULL_MODULUS,
    TOKEN_OUTCOME,
    TokenFunction,
    Tokenizer,
)
from claimcloak.operators import tokenize
from claimcloak.operators.counts import LIST_COLUMNS
from claimcloak.operators.frames import literal_frame
from claimcloak.plans.tables import ID_LIST_TABLE, TOKEN_LIST_TABLE, StageStatus
from claimcloak.reporting import CONSOLE_REPORTER, SILENT_REPORTER, Reporter
from claimcloak.sinks.database import Database
from claimcloak.sinks.scratch import cached

TOKENIZED_TABLE = "tokenized_rows"
FAILURES_TABLE = "token_failures"


@dataclass(frozen=True)
class TokenCoverage:
    """Row counts and tokenisation success rate for a token list."""

    total_records: int
    non_null_vtins: int
    null_vtins: int
    success_pct: float | None

    @classmethod
    def of(cls, token_list: DataFrame) -> Self:
        """Compute the coverage of a token list in one pass."""
        return cls(**tokenize.coverage(token_list).first().asDict())

    @classmethod
    def of_outcomes(cls, outcome_counts: dict[str, int]) -> Self:
        """Compute coverage from identifier counts per tokenisation outcome."""
        total_count = sum(outcome_counts.values())
        token_count = outcome_counts.get(TOKEN_OUTCOME, 0)
        success_pct = (
            float(round(Fraction(100 * token_count, total_count), 1))
            if total_count
            else None
        )
        return cls(total_count, token_count, total_count - token_count, success_pct)

    def __str__(self) -> str:
        rate_suffix = (
            "" if self.success_pct is None else f" ({self.success_pct}% success)"
        )
        return (
            f"{self.total_records} rows, {self.non_null_vtins} tokenised, "
            f"{self.null_vtins} failed{rate_suffix}"
        )


@dataclass(frozen=True)
class TokenListResult:
    """The output of stage two. In a dry run, it is returned without being saved.

    Attributes:
        status: Whether the stage was saved, previewed, or skipped because the input was empty.
        token_list: The listed identifiers with their tokens.
        outcomes: Identifier counts per outcome: `token`, `null_result`, or an error class.
        saved: Coverage recomputed from the saved table, or None if nothing was written.
    """

    status: StageStatus
    token_list: DataFrame
    outcomes: dict[str, int]
    saved: TokenCoverage | None = None

    @property
    def computed(self) -> TokenCoverage:
        """The coverage before saving."""
        return TokenCoverage.of_outcomes(self.outcomes)


def build_token_list(
    database: Database,
    key: Any,
    modulus: Any = FULL_MODULUS,
    *,
    dry_run: bool = True,
    token_function: TokenFunction | None = None,
    allow_collisions: bool = False,
    reporter: Reporter = CONSOLE_REPORTER,
) -> TokenListResult:
    """Run stage two on the ID list saved by stage one.

    If the list is empty, the stage is skipped and any existing token table is left unchanged.

    Args:
        database: Database to read `puf_tin_list` from and write `puf_vtin_list` to.
        key: The secret key used to generate tokens.
        modulus: The number of possible tokens.
        dry_run: If true (the default), the real tokens are computed but nothing is written.
        token_function: A custom token function; see `Tokenizer`.
        allow_collisions: Save the table even if two identifiers share a token.
        reporter: Receives coverage metrics, examples and the top rows by beneficiary count.

    Raises:
        TokenKeyError: If the key or modulus is missing. Raised before any data is read.
        TokenCollisionError: If two identifiers share a token. The existing table is kept.
        TokenFunctionError: If a custom function produced no tokens. The existing table is kept.
    """
    tokenizer = Tokenizer(key, modulus, token_function)
    id_list = database.read(ID_LIST_TABLE).select(*LIST_COLUMNS)
    target_table = f"{database.name}.{TOKEN_LIST_TABLE}"

    attempts_df = tokenize.with_token_outcomes(id_list, tokenizer)
    # Cached data is recomputed on executor loss, and a custom function may be non-deterministic.
    can_recompute = dry_run or token_function is None
    persist_context = (
        cached(attempts_df)
        if can_recompute
        else database.working_copy(TOKEN_LIST_TABLE, attempts_df)
    )
    with persist_context as persisted_df:
        outcome_counts = dict(sorted(persisted_df.groupBy("outcome").count().collect()))
        if not outcome_counts:
            reporter.note(f"{ID_LIST_TABLE} is empty; {target_table} was not written.")
            return TokenListResult(StageStatus.SKIPPED, id_list, outcome_counts)
        token_list = persisted_df.drop("outcome")
        outcome_summary = ", ".join(
            f"{count} {outcome}" for outcome, count in outcome_counts.items()
        )
        reporter.note(
            f"Computed: {TokenCoverage.of_outcomes(outcome_counts)}. By outcome: {outcome_summary}."
        )
        reporter.table(
            "Examples:", tokenize.build_crosswalk(token_list), tokenize.EXAMPLE_ROWS
        )
        if dry_run:
            title = f"Dry run: would replace {target_table} with rows such as these:"
            reporter.table(title, token_list.orderBy("tin"), tokenize.PREVIEW_ROWS)
            return TokenListResult(StageStatus.PREVIEWED, token_list, outcome_counts)
        if token_function is not None and TOKEN_OUTCOME not in outcome_counts:
            message = f"The token function gave no token ({outcome_summary}); {target_table} was not written."
            raise TokenFunctionError(message, outcome_counts)
        saved_df = save_token_list(
            database, token_list, allow_collisions=allow_collisions
        )

    saved_coverage = TokenCoverage.of(saved_df)
    reporter.note(f"Saved {target_table}: {saved_coverage}.")
    reporter.table("Largest tokenised rows:", tokenize.get_top_tokenized(saved_df))
    return TokenListResult(StageStatus.SAVED, saved_df, outcome_counts, saved_coverage)


def save_token_list(
    database: Database, token_list: DataFrame, *, allow_collisions: bool = False
) -> DataFrame:
    """Overwrite the token table, recording the version and policy of its source ID list."""
    id_list_properties = database.properties(ID_LIST_TABLE)
    return database.replace(
        TOKEN_LIST_TABLE,
        token_list,
        check=None if allow_collisions else tokenize.require_unique_tokens,
        input_version=id_list_properties.get("version"),
        policy=id_list_properties.get("policy"),
    )


def diagnose_tokens(
    database: Database, key: Any, modulus: Any, token_function: TokenFunction
) -> DataFrame:
    """Run stage two with a custom token function and report outcomes, even if every call failed.

    Returns:
        One row per `outcome`, with the identifier count (`tins`), whether the token table was
        written (`saved`), and its current token count (`saved_tokens`). Identifiers, keys and
        error messages are never included.
    """
    try:
        result = build_token_list(
            database,
            key,
            modulus,
            dry_run=False,
            token_function=token_function,
            reporter=SILENT_REPORTER,
        )
        outcome_counts, was_saved = result.outcomes, result.status is StageStatus.SAVED
    except TokenFunctionError as error:
        outcome_counts, was_saved = error.outcomes, False
    table_exists = database.has(TOKEN_LIST_TABLE)
    saved_token_count = (
        TokenCoverage.of(database.read(TOKEN_LIST_TABLE)).non_null_vtins
        if table_exists
        else 0
    )
    return literal_frame(
        database.spark,
        [
            (outcome, tin_count, was_saved, saved_token_count)
            for outcome, tin_count in outcome_counts.items()
        ],
        "outcome string, tins bigint, saved boolean, saved_tokens bigint",
    )


def save_tokenized_and_failed(token_list: DataFrame, database: Database) -> DataFrame:
    """Save tokenised and failed rows as two tables, and return the failures for correction."""
    with cached(token_list):
        database.replace(TOKENIZED_TABLE, tokenize.tokenized(token_list))
        return database.replace(FAILURES_TABLE, tokenize.get_token_failures(token_list))
