"""Union archived claims, which store identifiers as numbers, with current claims."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, lit
from pyspark.sql.types import NumericType

from claimcloak.errors import SourceError
from claimcloak.functions.identifiers import format_numeric_tin
from claimcloak.functions.names import quoted
from claimcloak.operators.counts import split_ids
from claimcloak.policy import DEFAULT_POLICY, Policy
from claimcloak.sinks.database import Database
from claimcloak.sources.discovery import Source
from claimcloak.sources.records import union_records


def convert_numeric_ids(
    tables: Mapping[str, DataFrame],
    id_columns: Mapping[str, Sequence[str]],
    quarantine: Database,
) -> dict[str, DataFrame]:
    """Convert numeric identifier columns to zero-padded strings so that discovery accepts them.

    Values that are not valid nine-digit identifiers become null, and their original rows are
    written to `<table>_quarantine`.

    Args:
        tables: All input tables, keyed by name.
        id_columns: The numeric identifier columns to convert, keyed by table name.
        quarantine: The database that receives rows with out-of-range values.
    """
    converted = dict(tables)
    for table, columns in id_columns.items():
        df = tables[table]
        out_of_range = lit(False)
        for column in columns:
            if not isinstance(df.schema[column].dataType, NumericType):
                raise SourceError(
                    f"{table}.{column} isn't numeric; text is never padded."
                )
            numeric_tin = col(quoted(column))
            out_of_range |= (
                numeric_tin.isNotNull() & format_numeric_tin(numeric_tin).isNull()
            )
            converted[table] = converted[table].withColumn(
                column, format_numeric_tin(numeric_tin)
            )
        quarantine.replace(f"{table}_quarantine", df.where(out_of_range))
    return converted


def build_list_with_archives(
    sources: Sequence[Source],
    archives: Collection[str],
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build the TIN list from all sources, setting `in_archive` for TINs in an archive table."""
    records = union_records(sources, "table_name")
    ids = (
        split_ids(records)
        .groupBy("tin", "bene_id", "clm_id")
        .agg(bool_or(col("table_name").isin(*archives)).alias("in_archive"))
    )
    summary = ids.groupBy("tin").agg(
        count("bene_id").alias("cnt_bene_id"),
        count("clm_id").alias("cnt_clm_id"),
        bool_or("in_archive").alias("in_archive"),
    )
    return summary.where(policy.is_listed())
