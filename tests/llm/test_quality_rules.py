"""Test quality rules against reference counts and compression ratio thresholds on adversarial texts."""

import base64
import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tallystar.llm import quality_rules, queries
from tests.compare import rows, sorted_rows
from tests.llm.corpus import documents, make_prose


def compute_expected_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(line in lines[:index] for index, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def assert_counts_match(docs_df) -> None:
    for text, *metrics in rows(
        quality_rules.evaluate_rules(docs_df),
        "text",
        *quality_rules.COUNT_COLUMNS,
        "base_failed",
    ):
        assert tuple(metrics) == compute_expected_counts(text)


def make_random_text(size: int) -> str:
    return " ".join(
        re.findall(
            ".{12}", base64.b64encode(random.Random(size).randbytes(size)).decode()
        )
    )[:size]


@settings(max_examples=5)
@given(
    st.lists(
        st.text("ab \n\r\x1c\u00a0é#<\U0001f6d2", max_size=60) | st.text(),
        min_size=30,
        max_size=60,
    )
)
def test_counts_match_reference_implementation(spark, texts):
    assert_counts_match(
        documents(
            spark, enumerate([*texts, "a b c a b c", "a a a a", "x\n\nx\n \n \nx "])
        )
    )


def test_counts_edge_case_rows_and_preserves_retained_rows(odd_docs, no_docs):
    assert_counts_match(odd_docs)
    assert sorted_rows(quality_rules.filter_by_rules(odd_docs)) == sorted_rows(
        odd_docs.filter("length(text) > 100")
    )
    assert rows(quality_rules.evaluate_rules(no_docs)) == []


def test_word_count_and_repetition_threshold_boundaries(spark):
    def make_text(num_distinct: int, num_repeated: int) -> str:
        return " ".join(
            [*["again"] * num_repeated, *(f"w{i}" for i in range(num_distinct))]
        )

    docs_df = documents(
        spark,
        enumerate(
            [make_text(49, 0), make_text(50, 0), make_text(30, 30), make_text(30, 31)]
        ),
    )
    assert sorted_rows(
        quality_rules.evaluate_rules(docs_df).filter("base_failed"), "doc_id"
    ) == [(0,), (3,)]


def test_compression_rules_reject_junk_that_passes_base_rules(spark):
    templated_text = " ".join(
        f"catalogue-item-number-{i:05d}-in-stock" for i in range(200)
    )
    expected_by_text = {
        templated_text: False,
        make_random_text(1500): False,
        make_random_text(30_000): False,
        f"{templated_text} {make_random_text(8000)}": False,
        f"{make_prose(1, 6000)} {make_random_text(2500)}": True,
        **{make_prose(2, count): True for count in (50, 300, 30_000)},
    }
    evaluated_df = quality_rules.evaluate_rules(
        documents(spark, enumerate(expected_by_text))
    )
    assert sorted_rows(evaluated_df, "doc_id", "base_failed", "kept") == [
        (i, False, is_kept) for i, is_kept in enumerate(expected_by_text.values())
    ]
    assert 0.3 < evaluated_df.filter("doc_id = 3").first().compression_ratio < 0.5


def test_high_quality_documents_pass_compression_rules(spark, sample_folder):
    labelled_df = queries.rule_verdicts(spark, sample_folder).join(
        queries.load_table(spark, sample_folder, "labels"), "doc_id"
    )
    assert set(rows(labelled_df.filter("quality = 1"), "base_failed", "kept")) == {
        (False, True),
        (True, False),
    }
