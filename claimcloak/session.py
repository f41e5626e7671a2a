"""Spark session builders and config helpers. The jobs also work with any other session."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local runs read files of a few megabytes, for which the cluster-sized defaults are wasteful.
LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.buffer.pageSize": "4m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def job_session(app_name: str = "claimcloak") -> SparkSession:
    """Get or create a session whose master, catalog and resources come from `spark-submit`."""
    return SparkSession.builder.appName(app_name).config(map=JOB_SETTINGS).getOrCreate()


def create_local_session(
    cores: int = 8, memory: str = "8g", **settings: str
) -> SparkSession:
    """Get or create a local session with one shuffle partition per core."""
    resource_settings = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
    }
    return (
        SparkSession.builder.appName("claimcloak")
        .master(f"local[{cores}]")
        .config(map={**JOB_SETTINGS, **LOCAL_SETTINGS, **resource_settings, **settings})
        .getOrCreate()
    )


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a Spark size setting, such as `10m`, in bytes."""
    value = spark.conf.get(key).strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", value).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


@contextmanager
def temporarily(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override Spark settings within the context. A query keeps the settings it started with."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
