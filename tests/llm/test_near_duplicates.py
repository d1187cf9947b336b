"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tallystar.llm import minhash, near_duplicates, queries
from tallystar.llm.components import connected_components
from tallystar.model import BIGINT, build_schema
from tallystar.sources.literals import create_lookup_table
from tests.compare import assert_matches_sql, rows, sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_prose,
    with_clashing_columns,
    words,
)


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_deduplicate(docs, threshold_pct: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in docs:
        tokens = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, bool(tokens)))
        }
    candidate_pairs = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if not shingles[a].isdisjoint(shingles[b])
    ]
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    roots = find_connected_components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    )


def test_sample_groups_match_brute_force(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    expected = brute_force_deduplicate(
        rows(queries.load_table(spark, folder, "documents"), "doc_id", "text"), 85
    )
    assert sorted_rows(queries.near_duplicate_groups(spark, folder)) == expected


def test_larger_sample_matches_reference_sql(spark, sample_folder):
    sql = queries.NEAR_DUPLICATE_GROUPS_SQL.replace(
        "FROM documents", f"FROM '{sample_folder}/documents.parquet'"
    )
    assert_matches_sql(
        queries.near_duplicate_groups(spark, sample_folder), sql, sample_folder
    )


def test_sparse_groups_chains_and_threshold_boundary_match_brute_force_across_tiles(
    spark,
):
    rng = random.Random(2)
    base_tokens = words(1, 120)
    chain_tokens = words(2, 700)
    variants = []
    for _ in range(250):
        edit_positions = set(rng.sample(range(5, 115, 7), rng.randint(1, 4)))
        variants.append(
            [
                f"{word}x" if i in edit_positions else word
                for i, word in enumerate(base_tokens)
            ]
        )
    chain = [chain_tokens[start : start + 200] for start in range(0, 500, 12)]
    boundary_cases = [words(3, 104), words(3, 89), words(4, 104), words(4, 88)]
    short_cases = [
        ["Two", "WORDS"],
        ["two\twords\n"],
        ["two", "words", "more"],
        ["É"],
        ["é"],
    ]
    texts = [
        " ".join(tokens)
        for tokens in (*variants, *chain, *boundary_cases, *short_cases)
    ]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))

    groups = near_duplicates.find_duplicate_groups(
        documents(spark, docs), 85, block_shingles=4000
    )
    assert sorted_rows(groups) == brute_force_deduplicate(docs, 85)


def test_star_shaped_group_and_near_misses_skip_tiled_comparison(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates,
        "_links_in_tiles",
        lambda *_: pytest.fail("the stars left work undone"),
    )
    rng, original = random.Random(4), words(5, 400)

    def make_variant(doc_id: int, edit_count: int) -> tuple[int, str]:
        edit_positions = rng.sample(range(5, 395, 5), edit_count)
        return doc_id, " ".join(
            f"edit{doc_id}" if i in edit_positions else word
            for i, word in enumerate(original)
        )

    docs = [
        *(make_variant(doc_id, 8 if doc_id < 50 else 5) for doc_id in range(200)),
        make_variant(200, 0),
    ]
    expected = brute_force_deduplicate(docs, 85)
    assert [root for _, _, root, _ in expected] == [*range(50), *[50] * 151]
    assert (
        sorted_rows(near_duplicates.find_duplicate_groups(documents(spark, docs), 85))
        == expected
    )


def test_handles_edge_case_rows_without_broadcast(spark, as_if_large):
    docs = documents(spark, [*EDGE_CASE_ROWS, (4, f"{LONG_TEXT} and more")])
    groups = near_duplicates.find_duplicate_groups(with_clashing_columns(docs))
    assert sorted_rows(
        groups.selectExpr("doc_id", "n_shingles = 0", "component_id", "kept")
    ) == [
        *[(doc_id, False, doc_id, True) for doc_id in (-9, -8, -8, -7)],
        (-6, False, -7, False),
        *[(doc_id, doc_id > -4, doc_id, True) for doc_id in (-5, -5, -4, -3, -2, -1)],
        (4, False, -4, False),
        (None, False, None, True),
        (None, True, None, True),
    ]


def test_keeps_one_unchanged_row_per_group_and_duplicate_id(odd_docs, no_docs):
    deduplicated = sorted_rows(near_duplicates.drop_near_duplicates(odd_docs))
    assert [row[0] for row in deduplicated] == [
        -9,
        -8,
        -7,
        -5,
        -4,
        -3,
        -2,
        -1,
        None,
        None,
    ]
    assert set(deduplicated) <= set(rows(odd_docs))
    assert rows(near_duplicates.drop_near_duplicates(no_docs)) == []


def test_uses_longest_text_for_duplicate_ids(spark):
    short_text = make_prose(1)
    long_text = make_prose(2, 240)
    docs = documents(
        spark,
        [
            (1, short_text),
            (2, short_text),
            (2, long_text),
            (2, None),
            (3, long_text),
            (3, make_prose(3)),
            (4, make_prose(3)),
        ],
    )
    assert sorted_rows(
        near_duplicates.find_duplicate_groups(docs), "doc_id", "component_id"
    ) == [
        (1, 1),
        *[(2, 2)] * 3,
        *[(3, 2)] * 2,
        (4, 4),
    ]
    deduplicated = near_duplicates.drop_near_duplicates(docs)
    assert sorted_rows(deduplicated, "doc_id", "text") == [
        (1, short_text),
        (2, long_text),
        (4, make_prose(3)),
    ]


def test_duplicate_rows_are_compared_once(spark, monkeypatch):
    edge_counts = []

    def connected_components_spy(edges):
        edge_counts.append(edges.count())
        return connected_components(edges)

    monkeypatch.setattr(
        near_duplicates, "connected_components", connected_components_spy
    )
    docs = documents(spark, [(1, make_prose(1)), (2, f"{make_prose(1)} Again.")] * 200)
    actual = sorted_rows(
        near_duplicates.find_duplicate_groups(docs), "doc_id", "component_id"
    )
    assert actual == [(1, 1)] * 200 + [(2, 1)] * 200
    assert edge_counts == [1]


@pytest.mark.parametrize("size", [8, 60, 4000])
def test_minhash_estimates_jaccard_similarity_even_with_mostly_empty_bins(size):
    rng = np.random.default_rng(size)
    probes = minhash.build_probe_order(192)
    match_rates = []
    for _ in range(200):
        union = rng.integers(0, 2**64, size, np.uint64)
        sig_a, sig_b = (
            minhash.compute_signature(np.sort(subset), probes)
            for subset in (union[size // 4 :], union[: -size // 4])
        )
        assert set(sig_a) <= set(union)
        match_rates.append((sig_a == sig_b).mean())
    assert np.mean(match_rates) == pytest.approx(0.5, abs=0.02)


def test_connected_components_handles_long_path_hub_self_loop_and_reversed_edges(spark):
    path = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (500, 500),
        (601, 600),
        (600, 601),
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    components = connected_components(
        create_lookup_table(spark, edges, build_schema(one=BIGINT, other=BIGINT))
    )
    assert sorted_rows(components) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
