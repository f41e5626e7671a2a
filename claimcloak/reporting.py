"""Console output for job progress and results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import mask


@dataclass(frozen=True)
class Reporter:
    """Prints progress messages and DataFrame previews.

    Attributes:
        enabled: If false, nothing is printed and previews trigger no Spark jobs.
        show_identifiers: Raw identifiers are masked unless this is set, because the console
            output of scheduled jobs usually ends up in logs.
    """

    enabled: bool = True
    show_identifiers: bool = False

    def note(self, message: str) -> None:
        """Print a progress message."""
        if self.enabled:
            print(message)

    def table(self, title: str, df: DataFrame, limit: int = 20) -> None:
        """Print a title and the first `limit` rows of a DataFrame."""
        if not self.enabled:
            return
        if "tin" in df.columns and not self.show_identifiers:
            df = df.withColumn("tin", mask("tin"))
        self.note(title)
        df.show(limit, truncate=40)


CONSOLE_REPORTER = Reporter()
SILENT_REPORTER = Reporter(enabled=False)
