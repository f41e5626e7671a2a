"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

MAX_FILES_MEASURED = 500


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. Catalogs resolve relative paths against the warehouse."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, directory)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.create(hadoop_path, False).close()


def fits_size_limit(df: DataFrame, limit_bytes: int) -> bool:
    """Return whether the DataFrame has input files and their total size is within the limit."""
    files = df.inputFiles()
    total_bytes = 0
    for uri in files:
        total_bytes += _get_file_size(df.sparkSession, uri)
        if total_bytes > limit_bytes:
            return False
    return bool(files)


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files, estimated from a sample if there are many."""
    files = sorted(df.inputFiles())
    step = len(files) // MAX_FILES_MEASURED + 1
    return step * sum(_get_file_size(df.sparkSession, uri) for uri in files[::step])


def _get_file_size(spark: SparkSession, uri: str) -> int:
    filesystem, hadoop_path = resolve_hadoop_path(spark, unquote(uri))
    return filesystem.getFileStatus(hadoop_path).getLen()
