"""Ingest landed claim files with varying schemas into a single source table.

The input has one row per line, with columns `file_name`, `line_no` and `raw_line`. Line 1 is the
file's header. Fields are pipe-delimited and unquoted.
"""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_position,
    arrays_overlap,
    col,
    get,
    lit,
    nullif,
    size,
    split,
    when,
)

from claimcloak.functions.names import ascii_lower
from claimcloak.operators.joins import lookup_join
from claimcloak.sinks.database import Database
from claimcloak.sinks.scratch import materialize
from claimcloak.sources.discovery import DEFAULT_LAYOUT, Layout

ACCEPTED_TABLE = "landed_claims"
QUARANTINE_TABLE = "landed_claims_quarantine"
LINE_KEY = ["file_name", "line_no"]
SEPARATOR = "|"
# Eighteen digits always fit in a 64-bit integer.
NUMERIC_ID = r"\A[0-9]{1,18}\z"


def parse_lines(lines: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Parse each data line into typed columns using its file's header, or set `reject_reason`.

    Rejected lines have null values and retain their `raw_line`. Headers are joined to the data
    lines, so a large file can be parsed in parallel across tasks.
    """
    numeric_cols = [layout.person_column, layout.claim_column]
    columns = [*layout.id_columns, *numeric_cols]
    headers = materialize(_parse_valid_headers(lines, layout), "headers")
    joined = lookup_join(lines.where(col("line_no") != 1), headers, "file_name", "left")
    joined = joined.withColumn("fields", _split_fields(col("raw_line")))
    parsed = joined.withColumns(
        {name: _get_field(col(f"{name}_index")) for name in columns}
    )

    has_invalid_id = reduce(
        or_, (~col(name).rlike(NUMERIC_ID) for name in numeric_cols)
    )
    reject_reason = (
        when(col("field_count").isNull(), "header")
        .when(size("fields") != col("field_count"), "field_count")
        .when(has_invalid_id, "bad_id")
    )
    is_valid = col("reject_reason").isNull()
    return parsed.withColumn("reject_reason", reject_reason).select(
        *LINE_KEY,
        *[when(is_valid, col(name)).alias(name) for name in layout.id_columns],
        *[
            when(is_valid, col(name).try_cast("bigint")).alias(name)
            for name in numeric_cols
        ],
        "reject_reason",
        when(~is_valid, col("raw_line")).alias("raw_line"),
    )


def load_lines(
    lines: DataFrame, database: Database, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Append lines that have not been loaded yet to the source table or the quarantine table.

    Each append is idempotent, so a load that fails between the two writes can be completed by
    rerunning it. Returns all lines in both tables after the load.
    """
    parsed = materialize(parse_lines(lines, layout), "parsed-lines")
    is_rejected = col("reject_reason").isNotNull()
    valid_lines = parsed.where(~is_rejected).drop("reject_reason", "raw_line")
    rejected_lines = parsed.where(is_rejected).select(
        *LINE_KEY, "raw_line", "reject_reason"
    )
    accepted = _append_new_lines(valid_lines, database, ACCEPTED_TABLE)
    quarantined = _append_new_lines(rejected_lines, database, QUARANTINE_TABLE)
    return accepted.unionByName(quarantined.drop("raw_line"), allowMissingColumns=True)


def _append_new_lines(lines: DataFrame, database: Database, table: str) -> DataFrame:
    """Append new lines, limiting the anti join to rows from the same files to keep it small."""
    database.recover(table)
    if not database.has(table):
        return database.replace(table, lines)
    files = materialize(lines.select("file_name").distinct(), "file-names")
    existing = lookup_join(
        database.read(table).select(*LINE_KEY), files, "file_name", "left_semi"
    )
    return database.append(table, lines.join(existing, LINE_KEY, "left_anti"))


def _parse_valid_headers(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return the field count and layout column indexes for each file with a valid header."""
    names = col("names")
    id_names = [name.lower() for name in layout.id_columns]
    is_valid = (
        (size(names) == size(array_distinct(names)))
        & array_contains(names, layout.person_column.lower())
        & array_contains(names, layout.claim_column.lower())
        & arrays_overlap(names, lit(id_names))
    )
    indexes = [
        (array_position(names, name.lower()) - 1).cast("int").alias(f"{name}_index")
        for name in (*layout.id_columns, layout.person_column, layout.claim_column)
    ]
    return (
        lines.where(col("line_no") == 1)
        .withColumn("names", _split_fields(ascii_lower(col("raw_line"))))
        .where(is_valid)
        .select("file_name", size(names).alias("field_count"), *indexes)
    )


def _split_fields(line: Column) -> Column:
    return split(line, re.escape(SEPARATOR), -1)


def _get_field(index: Column) -> Column:
    """Return the field at `index`, or null if it is empty or the file has no such column."""
    return nullif(get("fields", index), lit(""))
