"""Calendar period helpers for service and load dates, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    concat,
    datediff,
    floor,
    lit,
    pmod,
    trunc,
    when,
)

ALL_PERIODS = "all"
UNDATED = 2**31 - 1


def quarter_start(date_col: Column) -> Column:
    """Return the first day of the date's calendar quarter."""
    return trunc(date_col, "quarter")


def next_quarter_start(date_col: Column) -> Column:
    """Return the first day of the following calendar quarter."""
    return add_months(quarter_start(date_col), 3)


def days_after_quarter(service_date: Column, load_ts: Column) -> Column:
    """Count days from the service quarter's last day to the load; negative if loaded earlier."""
    return datediff(load_ts.cast("date"), next_quarter_start(service_date)) + 1


def quarter_number(date_col: Column) -> Column:
    """Return a sequential quarter index. Null dates map to `UNDATED`, which sorts last."""
    return coalesce(F.year(date_col) * 4 + F.quarter(date_col) - 1, lit(UNDATED))


def new_period_labels(quarter: Column, prev_quarter: Column | None = None) -> Column:
    """Return labels for the periods that contain index `quarter` but not `prev_quarter`, if given.

    Labels have the form `2025-Q3`, `2025` or `all`. Unknown dates belong only to `all`.
    """
    prev_quarter = lit(None).cast("int") if prev_quarter is None else prev_quarter
    year = floor(quarter / 4)
    is_dated = quarter != UNDATED
    labels = [
        (is_dated, concat(year, lit("-Q"), pmod(quarter, lit(4)) + 1)),
        (is_dated & ~year.eqNullSafe(floor(prev_quarter / 4)), year.cast("string")),
        (prev_quarter.isNull(), lit(ALL_PERIODS)),
    ]
    return concat(
        *[when(is_new, array(label)).otherwise(array()) for is_new, label in labels]
    )


def in_year(date_col: Column, year: int) -> Column:
    """Return whether a date is in a calendar year, using a range to allow predicate pushdown."""
    return date_col.between(date(year, 1, 1), date(year, 12, 31))


def start_of_day(day: date) -> Column:
    """Return the start of the day as a `timestamp_ntz` for comparison with load timestamps."""
    return lit(day.isoformat()).cast("timestamp_ntz")
