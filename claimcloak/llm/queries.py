"""Predefined queries that each run a corpus operator over a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2

from claimcloak.llm import recipe
from claimcloak.llm.documents import normalize_whitespace
from claimcloak.llm.exact_dedup import mark_exact_duplicates
from claimcloak.llm.html_extraction import extract_main_text
from claimcloak.llm.line_dedup import drop_template_lines
from claimcloak.llm.mixing import plan_mix
from claimcloak.llm.near_dedup import SimilarityConfig, mark_near_duplicates
from claimcloak.llm.packing import pack_documents
from claimcloak.llm.quality import with_quality_score
from claimcloak.llm.recipe import read_table
from claimcloak.llm.search import quantize_embedding, find_top_k_matches
from claimcloak.llm.substring_dedup import remove_repeated_passages


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document chunk."""
    return pack_documents(
        read_table(spark, data_dir, "documents"),
        recipe.get_tokenizer_file(),
        end_id=recipe.END_OF_DOCUMENT_ID,
        capacity=recipe.SEQUENCE_TOKENS,
    ).drop("ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, with source weights cycling through 1, 2, 3."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), recipe.source_weights())
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    return with_quality_score(docs, recipe.build_quality_model(docs, data_dir)).select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        "score",
        (col("score") >= recipe.MIN_QUALITY).cast("int").alias("predicted"),
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by at least 80% Jaccard similarity of their four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return mark_near_duplicates(docs, SimilarityConfig(shingle_words=4)).drop("key")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 35 words or more and hash each document's remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=35
    )
    digest = sha2(normalize_whitespace(col("text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding by quantised inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize_embedding(col("embedding"), scale=64).alias("vector")
    )
    return find_top_k_matches(vectors.where(col("vec_id") % 20 == 0), vectors, k=20)


def remove_template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template appears in five or more documents."""
    return drop_template_lines(read_table(spark, data_dir, "documents"))


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace and mark one per group to keep."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))
