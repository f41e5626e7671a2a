"""Quote and normalise table and column names read from data or a catalog."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import translate


def quoted(name: str) -> str:
    """Quote a SQL identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def ascii_lower(name: Column) -> Column:
    """Lowercase ASCII letters only; `lower` also converts homoglyphs such as the Kelvin sign."""
    return translate(name, ascii_uppercase, ascii_lowercase)
