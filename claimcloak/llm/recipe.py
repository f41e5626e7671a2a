"""Tables and settings shared by the predefined queries and the corpus pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, coalesce, col, crc32, lit, row_number

from claimcloak.llm.quality import QualityModel, train_quality_model
from claimcloak.sources.warehouse import table_path

MIN_QUALITY = 0.3
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
TOKENIZER_NAME = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `documents`, `labels`, `pages`, `conversations` or `embeddings` with all its columns."""
    return spark.read.parquet(table_path(data_dir, table))


def get_tokenizer_file(directory: str | None = None) -> str:
    """Return the path of the tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def is_held_out() -> Column:
    """Flag the 20% of documents whose labels are held out for evaluation; false for a null id."""
    bucket = crc32(col("doc_id").cast("string").cast("binary")) % 5
    return coalesce(bucket == 0, lit(False))


def build_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality model on `docs`, excluding the held-out labels."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return train_quality_model(docs, labels.where(~is_held_out()))


def source_weights() -> Column:
    """Assign weights cycling through 1, 2, 3 to sources ordered by name, with nulls last.

    The unpartitioned window processes only one row per source.
    """
    return (row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1) % 3 + 1
