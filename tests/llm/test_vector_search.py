"""Test bit-sliced vector search against brute-force inner products."""

import math

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.types import ArrayType, DoubleType

from tallystar.llm import queries, vector_search
from tallystar.model import BIGINT, build_schema
from tallystar.sources.literals import create_lookup_table
from tests.compare import assert_matches_sql, rows, sorted_rows
from tests.llm.corpus import with_clashing_columns


def search_neighbours(
    spark, vectors, k: int, block_rows: int = 1000, batch_rows: int = 1000
):
    vectors_df = create_lookup_table(
        spark, vectors, build_schema(vec_id=BIGINT, embedding=ArrayType(DoubleType()))
    )
    quantised_df = vector_search.quantise(with_clashing_columns(vectors_df), 256)
    return vector_search.search(
        vector_search.build_index(quantised_df, block_rows), quantised_df, k, batch_rows
    )


def brute_force_neighbours(vectors, k: int) -> list[tuple]:
    quantised = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in vectors
    }
    neighbours = []
    for query_id, query_vector in sorted(quantised.items()):
        scores = [
            (-sum(map(int.__mul__, query_vector, vector)), vec_id)
            for vec_id, vector in quantised.items()
            if vec_id != query_id
        ]
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return neighbours


def test_sample_matches_reference_sql(spark, sample_folder):
    sql = queries.NEAREST_VECTORS_SQL.replace(
        "FROM embeddings", f"FROM '{sample_folder}/embeddings.parquet'"
    )
    assert_matches_sql(
        queries.nearest_vectors(spark, sample_folder), sql, sample_folder
    )


@pytest.mark.parametrize("spread, dimensions", [(0.004, 3), (1.0, 17), (3e5, 6)])
def test_handles_ties_signs_and_large_values_across_blocks_and_batches(
    spark, spread, dimensions
):
    rng = np.random.default_rng(dimensions)
    vectors = list(
        zip(
            (rng.permutation(300) - 100).tolist(),
            rng.normal(0, spread, (300, dimensions)).tolist(),
        )
    )
    assert sorted_rows(
        search_neighbours(spark, vectors, 4, block_rows=70, batch_rows=90)
    ) == brute_force_neighbours(vectors, 4)


def test_skips_invalid_and_duplicate_vectors_and_zero_pads_short_vectors(spark):
    valid = [
        (1, [0.5, -1.0]),
        (2, [0.5, -1.0]),
        (3, []),
        (4, [-0.001]),
        (5, [0.0, 0.0, 2.0]),
        (6, [0.25] * 3000),
    ]
    invalid = [
        (7, None),
        (8, [None, 1.0]),
        (9, [math.nan]),
        (10, [-math.inf]),
        (None, [1.0]),
        valid[0],
        (1, [9.0]),
    ]
    assert sorted_rows(
        search_neighbours(spark, valid + invalid, 9)
    ) == brute_force_neighbours(valid, 9)


@pytest.mark.parametrize("vectors", [[], [(1, [1.0])]])
def test_returns_no_rows_without_candidates(spark, vectors):
    assert rows(search_neighbours(spark, vectors, 5)) == []


def test_scores_are_exact_within_64_bits_and_raise_on_overflow(spark):
    boundary_vectors = [
        (vec_id, [(-1) ** vec_id * (1.18e7 - vec_id)]) for vec_id in range(8)
    ]
    assert sorted_rows(
        search_neighbours(spark, boundary_vectors, 7)
    ) == brute_force_neighbours(boundary_vectors, 7)
    with pytest.raises(PythonException, match="OverflowError"):
        search_neighbours(spark, [(1, [1e9]), (2, [1e9])], 1).collect()
