"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage consumes the output of the previous one. All but the last return complete `documents`
rows, preserving extra columns regardless of their names. Text is never truncated, and empty
input produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimcloak.llm import recipe
from claimcloak.llm.exact_dedup import drop_exact_duplicates
from claimcloak.llm.mixing import mix_sources
from claimcloak.llm.near_dedup import drop_near_duplicates
from claimcloak.llm.packing import assemble_sequences, pack_documents
from claimcloak.llm.quality import drop_low_quality
from claimcloak.session import job_session
from claimcloak.sinks.scratch import materialize_with_cleanup


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the `labels` table in `sf_dir`.

    Null or blank texts are dropped. Duplicate rows and rows with a null id are scored on their
    text like any other row. The minimum score is inclusive.
    """
    return drop_low_quality(
        docs, recipe.build_quality_model(docs, sf_dir), recipe.MIN_QUALITY
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest text, then the smallest id.

    Null text is treated as empty, null ids sort last, and identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 80%.
    Null or blank texts never match and are kept. Null ids sort last, and identical rows are
    reduced to one.
    """
    return drop_near_duplicates(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same total word count, cycling weights 1, 2, 3 over sources (null last).

    Upsampled documents appear as duplicate rows with the same id. Null or blank texts are never
    sampled; duplicate rows and rows with a null id are sampled like any other row.
    """
    return mix_sources(docs, recipe.source_weights())


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return each piece with its token ids and position in a sequence.

    Duplicate rows and rows with a null id are all packed. Null text produces only the
    end-of-document token.
    """
    return pack_documents(
        docs,
        recipe.get_tokenizer_file(),
        end_id=recipe.END_OF_DOCUMENT_ID,
        capacity=recipe.SEQUENCE_TOKENS,
    )


STAGES = [
    ("quality_filter", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_by_source),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents` in `sf_dir`, materializing each to shared scratch space."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline and write its training sequences as Parquet."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--save-to", required=True, help="a new folder for the sequences"
    )
    options = parser.parse_args(arguments)
    packed_df = run(job_session("corpus-pipeline"), options.data)
    assemble_sequences(packed_df).write.parquet(options.save_to)


if __name__ == "__main__":
    main()
