"""Test the positive-unlabelled quality classifier: held-out accuracy, class prior, risk and edge cases."""

import zlib

import numpy as np
import pytest

from tallystar.llm import quality_classifier, queries
from tests.compare import rows, sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_junk_text,
    make_prose,
    with_clashing_columns,
)

MIXED_ROWS = [
    (doc_id, make_junk_text(doc_id) if doc_id % 10 < 3 else make_prose(doc_id))
    for doc_id in range(1000)
]


def trusted_ids(spark):
    return spark.range(1000).where("id % 10 > 6").toDF("doc_id")


def test_predicts_held_out_labels(spark, sample_folder):
    scores = queries.quality_scores(spark, sample_folder).toPandas()
    assert len(scores) == 1000 and scores.score.between(0, 1).all()
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert (scores.predicted == (scores.score >= 0.3)).all()
    holdout = scores[scores.held_out].merge(
        queries.load_table(spark, sample_folder, "labels").toPandas()
    )
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() >= 0.95


def test_trusted_ids_are_positive_labels_outside_held_out_fold(spark, sample_folder):
    labels = rows(
        queries.load_table(spark, sample_folder, "labels"), "doc_id", "quality"
    )
    expected = sorted(
        (doc_id,)
        for doc_id, is_positive in labels
        if is_positive and zlib.crc32(b"%d" % doc_id) % 5
    )
    assert sorted_rows(queries.load_trusted_doc_ids(spark, sample_folder)) == expected


def test_prior_is_estimated_from_full_corpus_with_small_warm_start(spark):
    features_df = quality_classifier.build_feature_table(
        documents(spark, MIXED_ROWS), trusted_ids(spark)
    )
    assert quality_classifier.fit_quality_model(
        features_df, warm_start_rows=80
    ).prior == pytest.approx(0.7, abs=0.04)


@pytest.mark.parametrize("prior, held_at_zero", [(0.2, False), (0.95, True)])
def test_risk_matches_definition_and_gradient_matches_finite_differences(
    prior, held_at_zero
):
    rng = np.random.default_rng(0)
    trusted = rng.normal(1, 1, (50, 3))
    corpus = rng.normal(0, 1, (80, 3))
    weights = np.array([0.5, 1.0, 0.2])
    risk = quality_classifier.non_negative_risk(
        lambda compute_sums: [compute_sums(trusted), compute_sums(corpus)],
        prior,
        penalty=0,
    )
    trusted_mean, corpus_mean = (
        (1 / (1 + np.exp(-features @ weights))).mean() for features in (trusted, corpus)
    )

    value, gradient = risk(weights)
    assert (corpus_mean < prior * trusted_mean) == held_at_zero
    assert value == pytest.approx(
        prior * (1 - trusted_mean) + max(corpus_mean - prior * trusted_mean, 0)
    )
    assert gradient == pytest.approx(
        [(risk(weights + step)[0] - value) / 1e-7 for step in np.eye(3) * 1e-7],
        abs=1e-5,
    )


def test_scores_edge_case_rows_and_preserves_retained_rows(spark):
    docs_df = with_clashing_columns(documents(spark, MIXED_ROWS + EDGE_CASE_ROWS))
    trusted_df = (
        trusted_ids(spark)
        .union(trusted_ids(spark))
        .union(docs_df.where("doc_id IS NULL").select("doc_id"))
    )
    scores = rows(quality_classifier.score_quality(docs_df, trusted_df))
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[-1] == dict(scores)[-2] and dict(scores)[-6] == dict(scores)[-7]

    filtered_df = quality_classifier.filter_by_quality(docs_df, trusted_df, 0.3).where(
        "doc_id >= 0 OR doc_id BETWEEN -8 AND -5"
    )
    assert sorted_rows(filtered_df) == sorted_rows(
        docs_df.where("doc_id % 10 >= 3 OR doc_id BETWEEN -8 AND -5")
    )


def test_score_defaults_to_half_without_trusted_documents(odd_docs, no_docs):
    assert set(rows(quality_classifier.score_quality(odd_docs, no_docs), "score")) == {
        (0.5,)
    }
    assert rows(quality_classifier.score_quality(no_docs, odd_docs)) == []
