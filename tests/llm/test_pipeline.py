"""Test that each corpus pipeline stage takes effect and that clean documents are retained."""

from collections import Counter

import pytest

import corpus_pipeline
from tallystar.sources.scratch import materialize
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_junk_text,
    make_prose,
    with_clashing_columns,
)

CLEAN_DOCS = [
    (doc_id, make_prose(doc_id, 30 + 3 * doc_id), ("a", "b", "c")[doc_id % 3])
    for doc_id in range(10, 160)
]
JUNK_DOCS = [(doc_id, make_junk_text(doc_id), "a") for doc_id in range(200, 240)]
SHORT_DOCS = [(doc_id, make_prose(doc_id, 48), "b") for doc_id in range(300, 305)]
DUPLICATE_DOCS = [
    (400, CLEAN_DOCS[0][1], "c"),
    (401, f"{CLEAN_DOCS[50][1]} The end.", "a"),
]


@pytest.fixture
def folder(spark, tmp_path) -> str:
    spark.range(10, 160, 2).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs_df = input_df = with_clashing_columns(
        documents(
            spark, CLEAN_DOCS + JUNK_DOCS + SHORT_DOCS + DUPLICATE_DOCS + EDGE_CASE_ROWS
        )
    )
    id_counts_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, folder))
        if name == "best_fit_packing":
            docs_df = docs_df.filter("piece = 0")
        else:
            assert docs_df.dtypes == input_df.dtypes and set(rows(docs_df)) <= set(
                rows(input_df)
            )
        id_counts_by_stage.append(
            Counter(
                doc_id for (doc_id,) in rows(docs_df.filter("doc_id >= 0"), "doc_id")
            )
        )

    classified, rule_filtered, deduplicated, mixed, packed = id_counts_by_stage
    for actual, expected in (
        (classified, CLEAN_DOCS + SHORT_DOCS + DUPLICATE_DOCS),
        (rule_filtered, CLEAN_DOCS + DUPLICATE_DOCS),
        (deduplicated, CLEAN_DOCS),
    ):
        assert actual == Counter(doc_id for doc_id, *_ in expected)
    assert set(mixed) <= set(deduplicated) and max(mixed.values()) == 2
    assert packed == mixed


def test_cli_writes_nearly_full_sequences_of_clean_documents(spark, folder):
    documents(spark, CLEAN_DOCS + JUNK_DOCS + DUPLICATE_DOCS).write.parquet(
        f"{folder}/documents.parquet"
    )
    corpus_pipeline.main([folder, f"{folder}/sequences"])
    lengths, token_ids, doc_ids = zip(
        *rows(spark.read.parquet(f"{folder}/sequences"), "length", "ids", "doc_ids")
    )
    assert [len(token_bytes) for token_bytes in token_ids] == [
        2 * length for length in lengths
    ]
    assert max(lengths) <= 1024 and sum(lengths) >= 0.85 * 1024 * len(lengths)
    assert set().union(*doc_ids) <= {doc_id for doc_id, *_ in CLEAN_DOCS}


def test_empty_input_returns_no_pieces(spark, folder, no_docs):
    no_docs.write.parquet(f"{folder}/documents.parquet")
    assert rows(corpus_pipeline.run(spark, folder)) == []
