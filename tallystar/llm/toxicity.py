"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

The scaling (Wang and Manning, 2012) reduces the regularisation penalty on n-grams strongly associated with one class,
and character n-grams also match inflected and compound forms. A few words can make a long text toxic, so term
frequencies are log-scaled, and n-grams that are not significantly more frequent in one class are dropped.

Scores depend only on the text. Null text is treated as empty, identical texts get the same score, and every input row
is scored, even with a null or duplicate id. If there are no labels, or only one class, all scores are equal.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit
from pyspark.sql.types import IntegerType, StructType
from pyspark.sql.pandas.types import to_arrow_type

from tallystar.llm.columns import logistic, map_text_bytes
from tallystar.llm.fitting import sample_at_most, tree_aggregate_sum
from tallystar.operators.joins import lookup_join
from tallystar.sources.scratch import materialize

WORD_PATTERN = re.compile(r"\w+")
NGRAM_LENGTHS = range(4, 8)
HASH_BITS = 22
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Critical value of the likelihood-ratio test (G-test) at p = 0.001.
SIGNIFICANCE_THRESHOLD = 10.8
# Length normalisation: long texts match more n-grams by chance, so features are scaled down by a small power of the
# n-gram count. The offset keeps values from growing too large for very short texts.
TYPICAL_NGRAMS = 2000
NGRAM_OFFSET = 100
LENGTH_POWER = 0.25
L2_PENALTY = 1.0
MAX_ITERATIONS = 60


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the selected n-gram hashes in ascending order, with weights premultiplied by log-count ratios."""

    ngrams: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self) -> Column:
        """Score the `text` column from 0 to 1, where higher means more likely to be toxic."""
        ngrams = self.ngrams
        weights = self.weights
        bias = self.bias
        return logistic(
            map_text_bytes(
                lambda text: bias + _extract_features(text, ngrams, weights)[1].sum(),
                "double",
            )
        )


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a model on `labels` and score every row, adding or replacing the `score` column."""
    return docs.withColumn("score", fit_toxicity_model(docs, labels).score())


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_ngrams: int = 16_384,
) -> ToxicityModel:
    """Fit a model on at most `max_examples` labelled documents, selecting at most `max_ngrams` n-grams.

    `labels` has the columns `doc_id` and `toxic` (0 or 1). Null labels are ignored; conflicting ones resolve to toxic.
    """
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
    )
    doc_labels = materialize(sample_at_most(doc_labels, max_examples))
    examples = materialize(
        lookup_join(docs.select("doc_id", "text"), doc_labels, ["doc_id"])
    )
    examples = examples.select(
        "label", coalesce("text", lit("")).cast("binary").alias("text")
    )

    ngrams, ratios = compute_log_count_ratios(
        tree_aggregate_sum(examples, _count_ngrams, _zero_counts()), max_ngrams
    )
    num_examples, num_toxic = examples.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if not len(ngrams):
        return ToxicityModel(
            ngrams, ratios, math.log((num_toxic + 1) / (num_examples - num_toxic + 1))
        )
    # Standardising the features would undo the log-count ratio scaling.
    estimator = LogisticRegression(
        regParam=L2_PENALTY / num_examples,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    model = estimator.fit(materialize(_to_sparse_vectors(examples, ngrams, ratios)))
    return ToxicityModel(ngrams, ratios * model.coefficients.toArray(), model.intercept)


def compute_log_count_ratios(
    counts: np.ndarray, max_ngrams: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most discriminative n-grams and the log ratios of their toxic to clean frequencies.

    `counts` holds each n-gram's document frequency in clean texts (row 0) and toxic texts (row 1). Smoothing splits
    one pseudo-count per n-gram between the classes in proportion to their totals, so rare n-grams favour neither.
    """
    class_totals = counts.sum(axis=1, keepdims=True)
    if not class_totals.all():
        return np.zeros(0, np.uint32), np.zeros(0)
    shares = class_totals / class_totals.sum()
    seen = np.flatnonzero(counts.any(axis=0))
    ngram_totals = counts[:, seen].sum(axis=0)
    g_statistic = sum(
        2 * observed * np.log(np.maximum(observed, 1) / (ngram_totals * share))
        for observed, share in zip(counts[:, seen], shares)
    )
    significant = np.flatnonzero(g_statistic >= SIGNIFICANCE_THRESHOLD)
    selected = np.sort(
        seen[
            significant[
                np.argsort(-g_statistic[significant], kind="stable")[:max_ngrams]
            ]
        ]
    )
    log_clean, log_toxic = np.log1p(counts[:, selected] / shares)
    return selected.astype(np.uint32), log_toxic - log_clean


def _to_sparse_vectors(
    examples: DataFrame, ngrams: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Convert the examples to labelled Spark ML sparse vectors."""
    vector_type = to_arrow_type(VectorUDT())

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = (
                _extract_features(text.as_py(), ngrams, ratios)
                for text in batch["text"]
            )
            vectors = [
                {"type": 0, "size": len(ngrams), "indices": indices, "values": values}
                for indices, values in features
            ]
            yield pa.record_batch(
                {"label": batch["label"], "features": pa.array(vectors, vector_type)}
            )

    return examples.mapInArrow(
        vectorise, StructType().add("label", IntegerType()).add("features", VectorUDT())
    )


def _zero_counts() -> np.ndarray:
    return np.zeros((2, 1 << HASH_BITS), np.int32)


def _count_ngrams(examples: pa.RecordBatch) -> np.ndarray:
    counts = _zero_counts()
    for label, text in zip(examples["label"].to_pylist(), examples["text"]):
        hashes, _ = _hash_ngrams(text.as_py())
        counts[label][hashes] += 1
    return counts


def _extract_features(
    text: bytes, ngrams: np.ndarray, scales: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `ngrams` that occur in the text, and their scaled feature values."""
    hashes, counts = _hash_ngrams(text)
    merged = np.sort(np.concatenate([hashes, ngrams]), kind="stable")
    matched = merged[1:][merged[1:] == merged[:-1]]
    indices = ngrams.searchsorted(matched).astype(np.int32)
    length_norm = (TYPICAL_NGRAMS / (len(hashes) + NGRAM_OFFSET)) ** LENGTH_POWER
    return (
        indices,
        scales[indices]
        * (1 + np.log(counts[hashes.searchsorted(matched)]))
        * length_norm,
    )


def _hash_ngrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams of each lowercased, space-padded word and return the sorted distinct hashes with counts."""
    normalised = " ".join(
        ["", *WORD_PATTERN.findall(text.decode(errors="replace").lower()), ""]
    )
    code_points = np.frombuffer(normalised.encode("utf-32-le"), np.uint32)
    rolling_hash = np.zeros(len(code_points) + 1, np.uint32)
    within_word = np.ones(len(code_points), bool)
    hashes = []
    for length in range(1, NGRAM_LENGTHS.stop):
        rolling_hash = (rolling_hash[:-1] ^ code_points[length - 1 :]) * HASH_MULTIPLIER
        rolling_hash ^= rolling_hash >> 15
        if length > 2:
            within_word = within_word[: len(rolling_hash)] & (
                code_points[length - 2 : -1] != ord(" ")
            )
        if length in NGRAM_LENGTHS:
            hashes.append(rolling_hash[within_word])
    return np.unique(np.concatenate(hashes) >> (32 - HASH_BITS), return_counts=True)
