"""Test tokenization against the tokenizers library and packing against sequential best-fit decreasing."""

import random
import zlib
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallystar.llm import defaults, packing, queries, tokens
from tallystar.model import BIGINT, INT, build_schema
from tallystar.sources.literals import create_lookup_table
from tests.compare import rows, sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_nulls_last,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def pieces_of():
    """Return a function that splits (doc_id, text) rows into token pieces using the tokenizers library."""
    tokenizer = Tokenizer.from_file(
        str(tokens.resolve_tokenizer_path(defaults.TOKENIZER_FILE))
    )
    tokenizer.encode_special_tokens = True

    def tokenize_and_split(docs, id_dtype: str = "<u2") -> list[tuple]:
        pieces = []
        for doc_id, text, *_ in docs:
            ids = np.array(
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
                id_dtype,
            )
            spans = [(max(end - 1024, 0), end) for end in range(len(ids), 0, -1024)][
                ::-1
            ]
            pieces += [
                (doc_id, i, start, end - start, ids[start:end].tobytes())
                for i, (start, end) in enumerate(spans)
            ]
        return sort_nulls_last(pieces)

    return tokenize_and_split


def make_pieces_df(spark, lengths):
    pieces = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return create_lookup_table(
        spark, pieces, build_schema(doc_id=BIGINT, piece=INT, length=BIGINT)
    )


def sequential_best_fit(lengths, capacity: int) -> int:
    gaps = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(gaps, length)
        insort(gaps, (gaps.pop(index) if index < len(gaps) else capacity) - length)
    return len(gaps)


def validate_and_count_sequences(packed: list, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, then return the sequence count."""
    sequence_lengths = Counter()
    for piece in sorted(packed, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=3)
@given(
    st.lists(
        st.text() | st.text("a1 \n\t\x1c\x85\u2003's.é"), min_size=60, max_size=100
    )
)
def test_token_ids_match_tokenizers_library(spark, pieces_of, texts):
    whitespace_texts = [
        f"a{char * width}{suffix}"
        for char in " \n"
        for width in (1, 2, 63, 64, 65, 66, 129)
        for suffix in ("", "b")
    ]
    docs = list(
        enumerate(
            [
                *texts,
                *whitespace_texts,
                *(" a" * count for count in (1022, 1023, 1024, 2047, 2048)),
            ]
        )
    )
    assert sorted_rows(
        queries.tokenize_with_defaults(documents(spark, docs))
    ) == pieces_of(docs)


def test_tokenizes_millions_of_consecutive_spaces(spark):
    pieces_df = queries.tokenize_with_defaults(
        documents(spark, [(1, " " * 2_000_000 + "x")])
    )
    assert rows(pieces_df.groupBy().sum("length")) == [(2_000_001,)]


def test_rejects_token_id_overflow_and_unsupported_tokenizer(no_docs):
    with pytest.raises(ValueError, match="do not fit 1 bytes"):
        queries.tokenize_with_defaults(no_docs, id_bytes=1)
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        tokens.read_vocabulary(tokens.resolve_tokenizer_path("word_bpe_49k.json"))


def test_sample_packing_is_lossless_and_no_worse_than_sequential_best_fit(
    spark, data_dir, pieces_of
):
    folder = str(data_dir / "sf0.001")
    packed = queries.packed_pieces(spark, folder).collect()
    expected = pieces_of(rows(queries.load_table(spark, folder, "documents")), "<u4")
    assert sorted(piece[:5] for piece in packed) == [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    ]
    assert validate_and_count_sequences(packed, 1024) <= sequential_best_fit(
        [piece.length for piece in packed], 1024
    )


@pytest.mark.parametrize("sizes", [range(1, 101), [51], [1], [34, 35, 36, 2]])
def test_multi_sweep_packing_approximates_sequential_best_fit(spark, sizes):
    lengths = random.Random(5).choices(sizes, k=6000)
    packed = packing.pack_pieces(
        make_pieces_df(spark, lengths), 100, gaps_per_sweep=200
    ).collect()
    assert sorted((piece.doc_id, piece.length) for piece in packed) == list(
        enumerate(lengths)
    )
    assert validate_and_count_sequences(packed, 100) <= 1.005 * sequential_best_fit(
        lengths, 100
    )


def test_packing_is_independent_of_partitioning(spark, as_if_large):
    pieces_df = make_pieces_df(spark, random.Random(6).choices(range(1, 21), k=300))
    baseline_df, repartitioned_df = (
        packing.pack_pieces(df, 20, gaps_per_sweep=60)
        for df in (pieces_df, pieces_df.repartition(7, "length"))
    )
    assert sorted_rows(baseline_df) == sorted_rows(repartitioned_df)


@given(st.lists(st.integers(1, 30), min_size=1, max_size=60))
def test_min_sequences_needed_is_within_bounds(lengths):
    min_sequences = packing.min_sequences_needed(
        np.bincount(lengths, minlength=31), np.zeros(31, int)
    )
    assert sum(lengths) / 30 <= min_sequences <= sequential_best_fit(lengths, 30)


def test_edge_case_documents_round_trip_through_packing(odd_docs, pieces_of):
    packed_df = packing.pack_pieces(
        with_clashing_columns(queries.tokenize_with_defaults(odd_docs)), 1024
    )
    recovered = [
        (doc_id, sequence.ids[defaults.ID_BYTES * start : defaults.ID_BYTES * end])
        for sequence in packing.assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(
            sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], sequence.length]
        )
    ]
    assert sort_nulls_last(recovered) == sort_nulls_last(
        (doc_id, ids) for doc_id, *_, ids in pieces_of(EDGE_CASE_ROWS)
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark, no_docs):
    assert (
        rows(
            packing.assemble_sequences(
                packing.pack_pieces(queries.tokenize_with_defaults(no_docs), 1024)
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="3 pieces have no length from 1 to 10"):
        packing.pack_pieces(make_pieces_df(spark, [5, 0, 11, None]), 10)
