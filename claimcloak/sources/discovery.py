"""Discover identifier columns across tables and validate that they can be safely unioned."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType, StringType

from claimcloak.errors import SourceError
from claimcloak.functions.names import quoted


@dataclass(frozen=True)
class Layout:
    """The column name mapping for a warehouse.

    Attributes:
        id_columns: Tax identifier columns. A table with any of these is a source.
        person_column: The beneficiary ID column, named `bene_id` in all outputs.
        claim_column: The claim ID column, named `clm_id` in all outputs.
        match_case: Whether matching is case-sensitive. If false, `TAX_NUM` matches `tax_num`.
    """

    id_columns: tuple[str, ...] = ("tax_num", "owng_prvdr_tin_num")
    person_column: str = "bene_id"
    claim_column: str = "clm_id"
    match_case: bool = True

    def matching(self, columns: Sequence[str], *names: str) -> list[str]:
        """Return the columns that match any of `names`, sorted."""
        normalize = str if self.match_case else str.lower
        normalized_names = set(map(normalize, names))
        return sorted(
            column for column in columns if normalize(column) in normalized_names
        )


DEFAULT_LAYOUT = Layout()


@dataclass(frozen=True)
class Source:
    """A table with identifier columns and standardized beneficiary and claim ID column names."""

    table_name: str
    rows: DataFrame
    id_columns: tuple[str, ...]

    def where(self, condition: Column) -> Self:
        """Return a copy of this source filtered by `condition`, for example to one data year."""
        return replace(self, rows=self.rows.where(condition))


def find_sources(
    tables: Mapping[str, DataFrame], layout: Layout = DEFAULT_LAYOUT
) -> list[Source]:
    """Return the tables with an identifier column, sorted by name. Only schemas are inspected.

    Raises:
        SourceError: If a source is missing the beneficiary or claim ID, or if unioning it would
            cause implicit casts, which drop leading zeros and merge distinct IDs.
    """
    sources = []
    for name, df in sorted(tables.items()):
        id_columns = layout.matching(df.columns, *layout.id_columns)
        if id_columns:
            _require_text(name, df, id_columns)
            sources.append(
                Source(
                    name, _standardize_id_columns(name, df, layout), tuple(id_columns)
                )
            )
    for column in ("bene_id", "clm_id"):
        _require_consistent_type(sources, column)
    return sources


def describe_sources(sources: Sequence[Source]) -> str:
    """Format all identifier columns as a comma-separated list of `table.column` names."""
    return ", ".join(
        f"{source.table_name}.{column}"
        for source in sources
        for column in source.id_columns
    )


def _require_text(table: str, df: DataFrame, id_columns: Sequence[str]) -> None:
    for column in id_columns:
        data_type = df.schema[column].dataType
        # Also reject collated strings, which would merge values that differ in case or padding.
        if data_type != StringType():
            raise SourceError(
                f"{table}.{column} is {data_type.simpleString()}, not plain text. "
                "For a number, declare its conversion with convert_numeric_ids."
            )


def _standardize_id_columns(table: str, df: DataFrame, layout: Layout) -> DataFrame:
    for target, column in (
        ("bene_id", layout.person_column),
        ("clm_id", layout.claim_column),
    ):
        matches = layout.matching(df.columns, column)
        if not matches:
            raise SourceError(
                f"Table {table} has a tax identifier but no column {column}."
            )
        if matches[0] != target:
            df = df.withColumn(target, col(quoted(matches[0])))
    return df


def _require_consistent_type(sources: Sequence[Source], column: str) -> None:
    first_table_by_type: dict[str, str] = {}
    for source in sources:
        data_type = source.rows.schema[column].dataType
        type_family = (
            "an integer"
            if isinstance(data_type, IntegralType)
            else data_type.typeName()
        )
        first_table_by_type.setdefault(type_family, source.table_name)
    if len(first_table_by_type) > 1:
        details = " but ".join(
            f"{kind} in {table}" for kind, table in first_table_by_type.items()
        )
        raise SourceError(f"Column {column} is {details}.")
