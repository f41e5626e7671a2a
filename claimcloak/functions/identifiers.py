"""Validate, classify, repair and extract tax identifiers (TINs)."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    lit,
    lpad,
    regexp_extract_all,
    replace,
    transform,
    translate,
    when,
)

TIN_DIGITS = 9

# TIN format patterns. Anchored with `\A` and `\z` because `$` allows a trailing newline.
WELL_FORMED = r"\A[0-9]{9}\z"
HYPHENATED = r"\A[0-9]{2}-[0-9]{7}\z"
UP_TO_NINE_DIGITS = r"\A[0-9]{1,9}\z"
ONLY_DIGITS = r"\A[0-9]+\z"
ONE_BAD_CHARACTER = r"(?s)\A(?=.{9}\z)[0-9]*[^0-9][0-9]*\z"
BLANK = r"\A *\z"
EMBEDDED_TIN = r"(?<![0-9])[0-9]{2}-?[0-9]{7}(?![0-9])"

ASCII_DIGITS = "0123456789"
FULL_WIDTH_DIGITS = "０１２３４５６７８９"
SEPARATORS = "- \t\r\n"


def is_well_formed(tin: Column) -> Column:
    """Return whether the value is exactly nine ASCII digits."""
    return tin.rlike(WELL_FORMED)


def shape(tin: Column, is_sentinel: Column) -> Column:
    """Classify the format of a TIN for data-quality reports."""
    return (
        when(tin.isNull(), "missing")
        .when(tin.rlike(BLANK), "blank")
        .when(is_sentinel, "sentinel")
        .when(is_well_formed(tin), "valid")
        .when(tin.rlike(HYPHENATED), "hyphenated")
        .when(tin.rlike(UP_TO_NINE_DIGITS), "short")
        .otherwise("other")
    )


def failure_reason(tin: Column) -> Column:
    """Classify a tokenisation failure. `refused` means the token function rejected a valid TIN."""
    return (
        when(tin.isNull(), "missing")
        .when(tin.rlike(BLANK), "blank")
        .when(is_well_formed(tin), "refused")
        .when(tin.rlike(ONLY_DIGITS), "wrong_length")
        .otherwise("bad_character")
    )


def repair_tin(tin: Column) -> Column:
    """Strip separators, convert full-width digits and zero-pad a TIN; null if still invalid."""
    digits = translate(tin, FULL_WIDTH_DIGITS + SEPARATORS, ASCII_DIGITS)
    return when(is_well_formed(tin), tin).when(
        digits.rlike(UP_TO_NINE_DIGITS), lpad(digits, TIN_DIGITS, "0")
    )


def format_numeric_tin(number: Column) -> Column:
    """Format an integer as a zero-padded nine-digit string.

    Fractional and out-of-range values become null rather than being truncated.
    """
    is_valid = number.between(0, 10**TIN_DIGITS - 1) & (number == floor(number))
    return when(is_valid, lpad(number.cast("bigint").cast("string"), TIN_DIGITS, "0"))


def mentions(text: Column) -> Column:
    """Extract all TIN-like numbers from text as nine-digit strings, including duplicates."""
    matches = regexp_extract_all(text, lit(EMBEDDED_TIN), 0)
    return transform(matches, lambda match: replace(match, lit("-")))
