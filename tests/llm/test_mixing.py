"""Tests for source mixing: targets against exact fractions, and rounding totals, probabilities and determinism."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from tallystar.llm import mixing, queries
from tallystar.model import INT, TEXT, build_schema
from tallystar.sources.literals import create_lookup_table
from tests.compare import rows, sorted_rows
from tests.llm.corpus import documents
from tests.plans import plans_run


def make_weights_df(spark, *weights):
    return create_lookup_table(spark, weights, build_schema(source=TEXT, weight=INT))


def compute_exact_targets(sizes: dict[str, int]) -> dict[str, Fraction]:
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets = {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def test_source_totals_approximate_exact_targets(spark, sample_folder):
    mix = queries.source_mix(spark, sample_folder).toPandas().set_index("doc_id")
    texts = rows(
        queries.load_table(spark, sample_folder, "documents"), "doc_id", "text"
    )
    assert mix["size"].to_dict() == {
        doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text)) for doc_id, text in texts
    }
    targets = compute_exact_targets(mix.groupby("source")["size"].sum().to_dict())
    for source, docs in mix.groupby("source"):
        assert set(docs.source_size) == {docs["size"].sum()}
        assert docs.target.tolist() == pytest.approx([targets[source]] * len(docs))
        assert abs(docs.taken.sum() - targets[source]) <= min(
            docs["size"].max() / 2, targets[source] / 200
        )
        assert (docs.copies <= 2).all() and (
            abs(docs.copies - docs.target / docs.source_size) < 1
        ).all()


def test_deep_tree_rounding_preserves_total_and_probabilities_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "FAN_IN", 8)
    docs = documents(
        spark,
        enumerate(
            "word " * size for size in random.Random(1).choices([1, 4, 30], k=6000)
        ),
    )
    weights = make_weights_df(spark, ("web", 1))
    plan = mixing.plan_copies(docs, weights, 1.3, 2)
    [(rounding_error,)] = rows(plan.selectExpr("abs(sum(size * copies) - max(target))"))
    assert rounding_error <= 15
    assert [
        mean for _, mean in rows(plan.groupBy("size").avg("copies"))
    ] == pytest.approx([1.3] * 3, abs=0.04)

    copies = sorted_rows(plan, "doc_id", "copies")
    assert (
        sorted_rows(
            mixing.plan_copies(docs.repartition(7), weights, 1.3, 2), "doc_id", "copies"
        )
        == copies
    )
    assert (
        sorted_rows(
            mixing.plan_copies(docs, weights, 1.3, 2, seed=1), "doc_id", "copies"
        )
        != copies
    )


def test_short_documents_offset_rounding_error_of_long_document(spark):
    docs = documents(
        spark, enumerate("word " * size for size in (3000, *range(1, 400, 3)))
    )
    for seed in range(2):
        plan = mixing.plan_copies(
            docs, make_weights_df(spark, ("web", 1)), 0.5, 2, seed
        )
        [(rounding_error, max_copies)] = rows(
            plan.selectExpr("abs(sum(size * copies) - max(target))", "max(copies)")
        )
        assert rounding_error <= 10 and max_copies == 1


def test_assigns_weights_in_code_point_order_with_nulls_last(odd_docs):
    assert sorted_rows(mixing.assign_cyclic_weights(odd_docs, (5, 2, 1))) == [
        ("books", 5),
        ("web", 2),
        ("Ω", 1),
        (None, 5),
    ]


def test_replicates_edge_case_rows_unchanged_and_ignores_invalid_weights(
    spark, odd_docs, as_if_large
):
    weights = make_weights_df(
        spark,
        ("web", 1),
        ("web", 1),
        (None, 3),
        ("books", None),
        ("books", -2),
        ("gone", 9),
    )
    included_docs = odd_docs.where("source IS NULL OR source = 'web'")
    assert sorted_rows(mixing.mix_sources(odd_docs, weights, 1.5, 2)) == sorted_rows(
        included_docs.union(included_docs)
    )


def test_duplicate_rows_are_rounded_together_and_empty_corpora_yield_no_copies(
    spark, no_docs
):
    weights = make_weights_df(spark, ("web", 1))
    duplicate_docs = documents(spark, [(i // 2, "a b") for i in range(40)])
    with plans_run(spark) as plans:
        assert (
            list(
                Counter(
                    rows(mixing.mix_sources(duplicate_docs, weights, 0.5, 2), "doc_id")
                ).values()
            )
            == [2] * 10
        )
    assert not re.search("Python|Arrow|RDD", "".join(plans))
    assert rows(
        mixing.plan_copies(documents(spark, [(1, None)]), weights, 1.5, 2),
        "target",
        "copies",
    ) == [(0, 0)]
    assert (
        rows(
            mixing.mix_sources(
                no_docs, mixing.assign_cyclic_weights(no_docs, (1,)), 1.5, 2
            )
        )
        == []
    )
