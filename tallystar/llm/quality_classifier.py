"""A positive-unlabelled (PU) quality classifier, trained on trusted documents and the corpus with no negative labels.

The corpus is a mixture of good (positive) and bad (negative) text. Given the positive class prior, the negative risk
is the loss on the corpus minus the prior times the loss on trusted text. The model minimises the resulting unbiased
risk, with the negative risk clamped at zero to prevent overfitting to the trusted documents (Kiryo et al., 2017).
The prior is estimated from the documents most similar to trusted ones (Garg et al., 2021).

Scores depend only on the text. A null text is scored as empty, and identical texts get the same score. Every input row
is counted and scored, even with a null or duplicate id. Without trusted documents, every score is 0.5.
"""

import string
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, lit, zeroifnull, zip_with

from tallystar.llm.columns import constant_array, logistic, map_text_bytes
from tallystar.llm.fitting import (
    LbfgsOptimiser,
    Objective,
    sample_at_most,
    sigmoid,
    tree_aggregate_sum,
)
from tallystar.operators.joins import lookup_join
from tallystar.sources.scratch import materialize

# Character classes whose frequencies distinguish prose from markup, lists, tables and all-caps text.
CHARACTER_CLASSES = (
    " \t\r\v\f",
    "\n",
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "'\"()-",
    "#*$%&",
    "|/\\=_~^+@",
    "<>[]{}`",
)
BYTE_CLASS_MATRIX = np.array(
    [
        [chr(byte) in char_class for byte in range(256)]
        for char_class in CHARACTER_CLASSES
    ],
    float,
)
WORD_LENGTH_BIN_EDGES = np.array([3, 6, 12, 24])
WORD_BUCKETS = 32
# Features are square roots of relative frequencies, scaled by these factors. Vocabulary is weighted below form so that
# a topic or language missing from the trusted documents is not misclassified as low quality.
FORM_SCALE, VOCABULARY_SCALE = 10.0, 2.0

WARM_START_EVALUATIONS = 300
RANKER_L2_PENALTY = 5.0
RISK_PENALTY, LEAST_RISK_PENALTY = 0.3, 1e-5
NUM_PRIOR_THRESHOLDS = 256
PRIOR_ERROR_PROBABILITY = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Linear weights over `text_features`, and the estimated fraction of good documents in the corpus."""

    weights: tuple[float, ...] = ()
    bias: float = 0.0
    prior: float = 0.5

    def score(self, features: Column) -> Column:
        """Return a score from 0 to 1, where higher means more similar to the trusted documents."""
        terms = zip_with(
            features,
            constant_array(self.weights, "double"),
            lambda value, weight: value * weight,
        )
        return logistic(
            aggregate(terms, lit(self.bias), lambda acc, term: acc + zeroifnull(term))
        )


def score_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return `doc_id` and `score` for every row. `trusted` lists the `doc_id` of known good documents.

    The texts are read once; fitting and scoring reuse the materialized features.
    """
    examples = build_feature_table(docs, trusted)
    return examples.select(
        "doc_id", fit_quality_model(examples).score(col("features")).alias("score")
    )


def filter_by_quality(
    docs: DataFrame, trusted: DataFrame, threshold: float
) -> DataFrame:
    """Return rows scoring at least `threshold`, unchanged. Scoring happens during the scan, so no text is shuffled."""
    model = fit_quality_model(build_feature_table(docs, trusted))
    return docs.filter(model.score(text_features()) >= threshold)


def build_feature_table(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Materialize a table of `doc_id`, `features` and `trusted` for `fit_quality_model`."""
    labels = trusted.select("doc_id").distinct().withColumn("trusted", lit(True))
    doc_features = docs.select("doc_id", text_features().alias("features"))
    return materialize(
        lookup_join(doc_features, labels, ["doc_id"], "left").fillna({"trusted": False})
    )


def text_features() -> Column:
    """Return a compact vector of form and vocabulary features computed over the entire `text`."""
    return map_text_bytes(_extract_features, "array<float>")


def fit_quality_model(
    examples: DataFrame, warm_start_rows: int = 20_000, passes: int = 5
) -> QualityModel:
    """Estimate the class prior and minimise the non-negative risk, both over all examples.

    Up to `warm_start_rows` trusted rows and as many corpus rows are collected to the driver for a warm start,
    followed by up to `passes` optimisation steps over the full table.
    """
    positives = _to_design_matrix(
        sample_at_most(examples.filter("trusted"), warm_start_rows).toArrow()
    )
    if not len(positives):
        return QualityModel()
    unlabelled = _to_design_matrix(sample_at_most(examples, warm_start_rows).toArrow())
    feature_means = np.append(unlabelled.mean(axis=0)[:-1], 0)
    positives, unlabelled = positives - feature_means, unlabelled - feature_means

    def sum_over_corpus(statistic: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum a statistic separately over the trusted rows and over all rows."""

        def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
            rows = _to_design_matrix(batch) - feature_means
            return np.stack(
                [
                    statistic(rows[batch["trusted"].to_numpy(zero_copy_only=False)]),
                    statistic(rows),
                ]
            )

        return tree_aggregate_sum(
            examples.drop("doc_id"),
            compute_batch_stats,
            np.zeros((2, len(statistic(positives[:1])))),
        )

    def sum_over_sample(statistic: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return np.stack([statistic(positives), statistic(unlabelled)])

    ranker_weights = _fit_ranker(positives, unlabelled)
    thresholds = np.append(
        -np.inf,
        np.quantile(
            positives @ ranker_weights,
            np.arange(NUM_PRIOR_THRESHOLDS) / NUM_PRIOR_THRESHOLDS,
        ),
    )
    prior = _estimate_best_bin_prior(
        *sum_over_corpus(
            lambda rows: len(rows)
            - np.searchsorted(np.sort(rows @ ranker_weights), thresholds)
        )
    )

    penalty = LEAST_RISK_PENALTY + RISK_PENALTY / len(positives)
    optimiser = LbfgsOptimiser(ranker_weights)
    optimiser.minimise(
        non_negative_risk(sum_over_sample, prior, penalty), WARM_START_EVALUATIONS
    )
    weights = optimiser.minimise(
        non_negative_risk(sum_over_corpus, prior, penalty), passes
    )
    return QualityModel(
        tuple(weights[:-1].tolist()),
        float(weights[-1] - feature_means @ weights),
        prior,
    )


def non_negative_risk(
    aggregate_fn: Callable, prior: float, penalty: float
) -> Objective:
    """Build the PU objective with sigmoid loss. `aggregate_fn` sums a statistic over trusted rows and over all rows."""

    def compute_risk(weights: np.ndarray) -> tuple[float, np.ndarray]:
        def compute_loss_stats(rows: np.ndarray) -> np.ndarray:
            scores = sigmoid(rows @ weights)
            return np.concatenate(
                [[len(rows), scores.sum()], (scores * (1 - scores)) @ rows]
            )

        # Each of these holds a mean loss, followed by its gradient.
        trusted_loss, corpus_loss = (
            sums[1:] / sums[0] for sums in aggregate_fn(compute_loss_stats)
        )
        negative_risk = corpus_loss - prior * trusted_loss
        total = (negative_risk if negative_risk[0] > 0 else 0) - prior * trusted_loss
        return _add_l2_penalty(prior + total[0], total[1:], weights, penalty)

    return compute_risk


def _fit_ranker(positives: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    """Fit a trusted-vs-unlabelled logistic regression. It ranks documents correctly but gives no decision threshold."""

    def compute_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        negated_positive_logits = -positives @ weights
        unlabelled_logits = unlabelled @ weights
        loss = (
            np.logaddexp(0, negated_positive_logits).mean()
            + np.logaddexp(0, unlabelled_logits).mean()
        )
        gradient = sigmoid(unlabelled_logits) @ unlabelled / len(unlabelled) - sigmoid(
            negated_positive_logits
        ) @ positives / len(positives)
        return _add_l2_penalty(
            loss, gradient, weights, RANKER_L2_PENALTY / len(positives)
        )

    return LbfgsOptimiser(np.zeros(positives.shape[1])).minimise(
        compute_loss, WARM_START_EVALUATIONS
    )


def _estimate_best_bin_prior(
    trusted_counts: np.ndarray, corpus_counts: np.ndarray
) -> float:
    """Estimate the class prior from the row counts above each score threshold. All rows pass the first threshold.

    Above a threshold that excludes all negatives, the corpus fraction equals the prior times the trusted fraction.
    Such a threshold is estimated by minimising the upper confidence bound on the ratio of the two fractions.
    """
    trusted_fraction = np.maximum(trusted_counts, 1) / trusted_counts[0]
    corpus_fraction = corpus_counts / corpus_counts[0]
    margin = np.sqrt(np.log(4 / PRIOR_ERROR_PROBABILITY) / 2) * (
        trusted_counts[0] ** -0.5 + corpus_counts[0] ** -0.5
    )
    best_index = np.argmin((corpus_fraction + margin) / trusted_fraction)
    return float(corpus_fraction[best_index] / trusted_fraction[best_index])


def _add_l2_penalty(
    loss: float, gradient: np.ndarray, weights: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    penalised_weights = np.append(weights[:-1], 0)
    return (
        loss + penalty / 2 * penalised_weights @ penalised_weights,
        gradient + penalty * penalised_weights,
    )


def _to_design_matrix(examples: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Stack the feature vectors as rows and append a column of ones for the bias."""
    vectors = examples["features"].to_numpy(zero_copy_only=False)
    return (
        np.column_stack([np.stack(vectors), np.ones(len(vectors))])
        if len(vectors)
        else np.zeros((0, 1))
    )


def _extract_features(text: bytes) -> np.ndarray:
    words = text.lower().split()
    hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    bigrams = np.sort(hashes[:-1] << 32 | hashes[1:])
    lines = [line for line in text.split(b"\n") if line.strip()]
    inv_word_count = 1 / max(len(words), 1)
    form_features = np.concatenate(
        [
            BYTE_CLASS_MATRIX
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / max(len(text), 1),
            np.bincount(
                WORD_LENGTH_BIN_EDGES.searchsorted(lengths),
                minlength=len(WORD_LENGTH_BIN_EDGES) + 1,
            )
            * inv_word_count,
            [
                inv_word_count,
                np.count_nonzero(hashes[1:] == hashes[:-1]) * inv_word_count,
                np.count_nonzero(bigrams[1:] == bigrams[:-1]) * inv_word_count,
                (len(lines) - len(set(lines))) / max(len(lines), 1),
            ],
        ]
    )
    vocabulary_features = (
        np.bincount(hashes % WORD_BUCKETS, minlength=WORD_BUCKETS) * inv_word_count
    )
    return np.concatenate(
        [
            FORM_SCALE * np.sqrt(form_features),
            VOCABULARY_SCALE * np.sqrt(vocabulary_features),
        ],
        dtype=np.float32,
    )
