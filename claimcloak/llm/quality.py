"""Score document quality with pooled random-indexing vectors and a calibrated neural network.

Word vectors are learned from the full corpus. The classifier is trained on a bounded sample of
labelled documents. The model has a fixed size of about 4 MB, so scoring needs no shuffle. A score
depends only on the document's text, which is never truncated.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from claimcloak.llm.arrays import to_binary_array, flatten_bytes
from claimcloak.llm.documents import document_key, deduplicate_by_key
from claimcloak.llm.network import MLPClassifier, fit_classifier
from claimcloak.llm.word_vectors import (
    DIMENSIONS,
    embed_documents,
    learn_context_vectors,
)


@dataclass(frozen=True)
class QualityModel:
    """Corpus word vectors and a classifier that scores mean-pooled document embeddings."""

    context_vectors: np.ndarray
    network: MLPClassifier

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality, or 0 if null or without words."""
        vectors = embed_documents(texts, self.context_vectors)
        # Round because a matrix product's low-order bits can depend on a row's batch position.
        probabilities = self.network.probabilities(vectors).round(12)
        return np.where(vectors.any(axis=1), probabilities, 0.0)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = 20_000, seed: int = 0
) -> QualityModel:
    """Learn word vectors from all documents and train the classifier on the labelled ones.

    Null labels, labels with no matching document and labels for texts without words are ignored.
    If an id has several labels, the lowest is used. Duplicate rows count as one example. If either
    class has no examples, every text with words is scored with the smoothed positive rate, which
    is 0.5 for an empty training set.

    Args:
        docs: `doc_id` and `text`; other columns are ignored.
        labels: `doc_id` and `quality`, 1 for good and 0 for bad; other columns are ignored.
        max_examples: Maximum number of labelled documents used to train the classifier.
        seed: Random seed for sampling those documents and initialising the weights.
    """
    context_vectors = learn_context_vectors(docs)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(context_vectors)

    @arrow_udf("binary")
    def embed_texts(texts: pa.Array) -> pa.Array:
        vectors = embed_documents(texts, broadcast_vectors.value).astype(np.float32)
        return to_binary_array(vectors.ravel(), np.arange(len(texts) + 1) * DIMENSIONS)

    sample_hash = xxhash64(lit(seed), "doc_id")
    sampled_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(sample_hash, "doc_id")
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = (
        deduplicate_by_key(labelled_docs, document_key())
        .select("key", "row.quality", embed_texts("row.text").alias("vector"))
        .orderBy("key")
        .limit(max_examples)
        .toArrow()
    )
    vectors = (
        flatten_bytes(examples["vector"])[0].view(np.float32).reshape(-1, DIMENSIONS)
    )
    has_words = vectors.any(axis=1)
    targets = examples["quality"].to_numpy()[has_words].astype(float)
    network = fit_classifier(vectors[has_words].astype(float), targets, seed)
    return QualityModel(context_vectors, network)


def with_quality_score(
    docs: DataFrame, model: QualityModel, column: str = "score"
) -> DataFrame:
    """Add a quality score for each row's full `text`, replacing any column of the same name.

    Identical texts get identical scores; null texts and texts without words score 0. Other columns
    are not read and may be null. Empty input produces an empty result.
    """
    return docs.withColumn(column, _score(docs, model))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Keep rows that score at least `min_score`, preserving all columns and duplicate rows."""
    return docs.where(_score(docs, model) >= min_score)


def _score(docs: DataFrame, model: QualityModel) -> Column:
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(model.context_vectors)
    network = model.network

    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(QualityModel(broadcast_vectors.value, network).scores(texts))

    return quality_score("text")
