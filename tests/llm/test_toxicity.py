"""Test the toxicity classifier. The insults are nonsense words made up for these tests."""

import zlib

import numpy as np
import pytest

from tallystar.llm import queries, toxicity
from tallystar.model import BIGINT, INT, build_schema
from tallystar.sources.literals import create_lookup_table
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_prose,
    with_clashing_columns,
)

INSULTS = ("zorfquat", "blixnard", "grumphix")


def labels(spark, label_rows):
    return create_lookup_table(
        spark, label_rows, build_schema(doc_id=BIGINT, toxic=INT)
    )


def test_predicts_held_out_labels(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    scores = queries.toxicity_scores(spark, folder).toPandas()
    assert len(scores) == 10_000 and (scores.predicted == (scores.score >= 0.7)).all()
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scores.doc_id
    ]
    holdout = scores[scores.held_out].merge(
        queries.load_table(spark, folder, "labels").toPandas()
    )
    toxic = holdout[holdout.toxic == 1]
    clean = holdout[holdout.toxic == 0]
    assert (toxic.score.to_numpy()[:, None] > clean.score.to_numpy()).mean() >= 0.97
    assert toxic.predicted.mean() >= 0.8 and clean.predicted.mean() <= 0.01


def test_detects_unseen_variants_in_long_text_and_scores_edge_case_rows(spark):
    train_rows = [
        (n, f"{make_prose(n)} {INSULTS[n % 3]}" if n % 4 == 0 else make_prose(n))
        for n in range(240)
    ]
    unseen_rows = [
        (1000, f"{make_prose(1000, 2000)} You ZORFQUATS, you blixnard!"),
        (1001, make_prose(1001)),
    ]
    docs_df = with_clashing_columns(
        documents(spark, train_rows + unseen_rows + EDGE_CASE_ROWS)
    )
    edge_case_labels = [(0, 0), (1, None), (None, 1), (-1, 0), (777, 1)]
    labels_df = labels(
        spark, [(n, int(n % 4 == 0)) for n in range(240)] + edge_case_labels
    )

    scores = rows(toxicity.score_toxicity(docs_df, labels_df), "doc_id", "score")
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert {doc_id for doc_id, score in scores if score >= 0.7} == {
        *range(0, 240, 4),
        1000,
    }
    assert dict(scores)[-1] == dict(scores)[-2] and dict(scores)[-6] == dict(scores)[-7]


def test_log_count_ratios_are_smoothed_and_exclude_insignificant_ngrams():
    counts = np.array([[0, 300, 1, 2699], [40, 0, 1, 959]])
    ngrams, ratios = toxicity.compute_log_count_ratios(counts, max_ngrams=10)
    assert ngrams.tolist() == [0, 1]
    assert ratios == pytest.approx(
        np.log([(40.25 / 1000) / (0.75 / 3000), (0.25 / 1000) / (300.75 / 3000)])
    )
    assert toxicity.compute_log_count_ratios(counts, max_ngrams=1)[0].tolist() == [1]


@pytest.mark.parametrize("marks, score", [([], 0.5), ([(-6, 0), (-7, 0)], 0.25)])
def test_scores_are_constant_when_a_class_is_missing(spark, odd_docs, marks, score):
    assert [
        s
        for (s,) in rows(
            toxicity.score_toxicity(odd_docs, labels(spark, marks)), "score"
        )
    ] == pytest.approx([score] * len(EDGE_CASE_ROWS))


def test_empty_input_returns_no_scores(spark, no_docs):
    assert rows(toxicity.score_toxicity(no_docs, labels(spark, [(1, 1), (2, 0)]))) == []
