"""Classify pages by URL: explicit rules first, then a classifier trained on a small table of labelled URLs.

The classifier is a logistic regression on hashed character n-grams of the host and the path, so it recognises
lookalike hosts that are not yet on a blocklist. Features, gradients and scores are all Spark expressions.

The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased. The path follows, up to `?` or
`#`. Both are empty if the URL is null or has no `://`; such a URL matches no rule and is scored like any other.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    concat,
    exp,
    greatest,
    inline,
    length,
    lit,
    log1p,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sqrt,
    struct,
    transform,
    translate,
    when,
)

from tallystar.llm.columns import constant_array, logistic
from tallystar.llm.fitting import LbfgsOptimiser, sample_at_most
from tallystar.sources.scratch import cached

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)
BIAS_BUCKET = 0
L2_PENALTY = 0.05
TRAINING_TASKS = 4
# The weights appear as literals in every query plan that Spark logs and retains, so round them to keep plans small.
WEIGHT_DECIMALS = 3


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as it is reported, such as `example.org/es/`."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hash bucket."""

    weights: Sequence[float]

    def score(self, url: Column) -> Column:
        """Score a URL from 0 to 1, where higher means more similar to the blocked training examples."""
        return logistic(
            _margin(_extract_features(url, len(self.weights)), self.weights)
        )


def extract_host(url: Column) -> Column:
    """Extract the host, including any port or username, with A-Z lowercased."""
    host = coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit(""))
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each row's `url`, adding or replacing the columns `host`, `path`, `rule`, `verdict` and `score`.

    The longest matching rule takes precedence; ties go to the longer host, then to block rules. If no rule matches,
    `rule` is null and the URL is blocked when its score exceeds `threshold`. Duplicate rows get the same result.
    No shuffle is required.
    """
    host, path = col("host"), col("path")
    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.name), len(rule.host), rule.verdict == BLOCK),
        reverse=True,
    )
    conditions = [
        concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(rule.path)
        for rule in sorted_rules
    ]
    rule_names = [
        when(condition, rule.name) for condition, rule in zip(conditions, sorted_rules)
    ]
    verdicts = [
        when(condition, rule.verdict)
        for condition, rule in zip(conditions, sorted_rules)
    ]

    url = col("url")
    scored = pages.withColumns(
        {
            "host": extract_host(url),
            "path": extract_path(url),
            "score": model.score(url),
        }
    )
    return scored.withColumns(
        {
            "rule": coalesce(*rule_names, lit(None).cast("string")),
            "verdict": coalesce(
                *verdicts, when(col("score") > threshold, BLOCK).otherwise(ALLOW)
            ),
        }
    )


def fit_url_model(
    labelled_urls: DataFrame,
    buckets: int = 16_384,
    max_examples: int = 50_000,
    passes: int = 20,
) -> UrlModel:
    """Fit a model on at most `max_examples` rows of `url` and `blocked` (boolean), in at most `passes` passes.

    Both classes get the same total weight to correct for class imbalance. Rows with nulls and duplicate rows are
    dropped. With no training rows, every URL scores 0.5.
    """
    sample = sample_at_most(
        labelled_urls.select("url", "blocked").dropna().distinct(), max_examples
    )
    label = col("blocked").cast("double").alias("label")
    features_df = sample.repartition(TRAINING_TASKS).select(
        label, _extract_features(col("url"), buckets).alias("parts")
    )

    with cached(features_df):
        [blocked_share] = features_df.agg(avg("label")).first()
        class_share = when(col("label") == 1, lit(blocked_share)).otherwise(
            1 - lit(blocked_share)
        )
        examples = features_df.withColumn("importance", 0.5 / class_share)

        def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            loss = L2_PENALTY / 2 * weights @ weights
            gradient = L2_PENALTY * weights
            for bucket, bucket_gradient, bucket_loss in _compute_gradients(
                examples, weights.tolist()
            ).collect():
                gradient[bucket] += bucket_gradient
                loss += bucket_loss if bucket == BIAS_BUCKET else 0
            return loss, gradient

        return UrlModel(
            LbfgsOptimiser(np.zeros(buckets))
            .minimise(compute_loss_and_gradient, passes)
            .tolist()
        )


def _compute_gradients(examples: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Sum the gradient and log loss per bucket. The bias bucket counts each example once, so it has the total loss."""
    margin = col("margin")
    label = col("label")
    sample_weight = col("importance")
    log_loss = greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin))) - label * margin
    errors = examples.withColumn("margin", _margin(col("parts"), weights)).select(
        "parts",
        (sample_weight * (logistic(margin) - label)).alias("error"),
        (sample_weight * log_loss).alias("loss"),
    )
    by_group = errors.select("error", "loss", inline("parts"))
    by_bucket = by_group.selectExpr(
        "explode(buckets) AS bucket", "error * value AS slope", "loss"
    )
    return by_bucket.groupBy("bucket").agg(F.sum("slope"), F.sum("loss"))


def _margin(feature_groups: Column, weights: Sequence[float]) -> Column:
    weight_array = constant_array(
        [round(weight, WEIGHT_DECIMALS) for weight in weights], "double"
    )

    def add_group(total: Column, group: Column) -> Column:
        return total + group["value"] * aggregate(
            group["buckets"], lit(0.0), lambda acc, i: acc + weight_array[i]
        )

    return aggregate(feature_groups, lit(0.0), add_group)


def _extract_features(url: Column, buckets: int) -> Column:
    """Build the bias, host and path feature groups, each a struct of hash `buckets` and their shared `value`.

    The host and path are each normalised by their own length, so that a long path cannot outweigh the host.
    """

    def hash_ngrams(namespace: str, text: Column) -> Column:
        padded = concat(lit("^"), text, lit("$"))
        ngrams = concat(
            *[
                regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))"), 1)
                for n in NGRAM_LENGTHS
            ]
        )
        hashes = transform(
            ngrams,
            lambda ngram: 1 + pmod(F.hash(lit(namespace), ngram), lit(buckets - 1)),
        )
        return struct(
            hashes.alias("buckets"), (1 / sqrt(length(padded))).alias("value")
        )

    bias = struct(array(lit(BIAS_BUCKET)).alias("buckets"), lit(1.0).alias("value"))
    return array(
        bias,
        hash_ngrams("host", extract_host(url)),
        hash_ngrams("path", extract_path(url)),
    )
