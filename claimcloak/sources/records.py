"""Union claim tables with different schemas into (identifier, beneficiary, claim) records."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from claimcloak.functions.names import quoted
from claimcloak.operators.frames import union_all
from claimcloak.sources.discovery import Source

RECORDS_VIEW = "temp_tin_records"


def unpivot_identifiers(sources: Sequence[Source], *extra_cols: str) -> DataFrame:
    """Return one row per source row and identifier column, with the value as `tin`, even if null.

    A table with multiple identifier columns is unpivoted so that it is scanned only once.

    Args:
        sources: One or more batch or streaming tables.
        extra_cols: Additional columns to keep. Include `table_name` and `column_name` to record
            the source of each value.
    """
    lineage_cols = {"table_name", "column_name"}
    data_cols = [quoted(column) for column in extra_cols if column not in lineage_cols]
    return union_all(_unpivot_source(source, data_cols) for source in sources).select(
        "tin", *extra_cols
    )


def union_records(sources: Sequence[Source], *extra_cols: str) -> DataFrame:
    """Return a record of `tin`, `bene_id`, `clm_id` and `extra_cols` per non-null identifier value.

    Identifiers are not normalized, and duplicate rows are preserved.
    """
    # Also filter before the unpivot so that the predicate is pushed down to the file scan.
    filtered = [
        source.where(
            reduce(or_, (col(quoted(name)).isNotNull() for name in source.id_columns))
        )
        for source in sources
    ]
    return unpivot_identifiers(filtered, "bene_id", "clm_id", *extra_cols).where(
        col("tin").isNotNull()
    )


def register_records_view(records: DataFrame) -> DataFrame:
    """Register the records as a session-scoped temp view and return the view."""
    records.createOrReplaceTempView(RECORDS_VIEW)
    return records.sparkSession.table(RECORDS_VIEW)


def _unpivot_source(source: Source, data_cols: list[str]) -> DataFrame:
    table_name = lit(source.table_name).alias("table_name")
    if len(source.id_columns) == 1:
        (column,) = source.id_columns
        tin = col(quoted(column)).alias("tin")
        return source.rows.select(
            *data_cols, lit(column).alias("column_name"), tin, table_name
        )
    id_columns = [quoted(column) for column in source.id_columns]
    return source.rows.unpivot(data_cols, id_columns, "column_name", "tin").select(
        "*", table_name
    )
