"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

DOCUMENTS_PER_BATCH = 500
PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)

# Pre-tokenization pattern for byte-level BPE. `(?:\s{64})*\s{1,64}` is equivalent to `\s+`, but does not overflow
# the regex engine's stack on a very long run of whitespace.
SPLIT_PATTERN = r"(?>'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|(?:\s{64})*\s{1,64}(?!\S)|\s+"
# Printable bytes, which a byte-level vocabulary stores unchanged. The rest map, in order, to code points from 256 up.
VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def read_vocabulary(path: Path | str) -> dict[bytes, int]:
    """Read the non-special tokens of a byte-level BPE from a `tokenizers` file. Ids must follow the merge order.

    The vocabulary is used with `tiktoken`, which produces the same ids about four times as fast.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merged_ids != sorted(merged_ids):
        raise ValueError(f"the ids in {path} do not follow its order of merges")

    remapped_bytes = [byte for byte in range(256) if byte not in VISIBLE_BYTES]
    byte_decoder = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
    special_tokens = {token["content"] for token in config["added_tokens"]}
    vocabulary = {
        token: token_id
        for token, token_id in model["vocab"].items()
        if token not in special_tokens
    }
    return {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in vocabulary.items()
    }


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: Path | str,
    max_length: int,
    eos_id: int,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize each text in full, append `eos_id`, and split the result only if it exceeds `max_length` tokens.

    The first piece holds the remainder, so all later pieces are full. The output columns are `doc_id`, `piece`
    (zero-based), `start` (token offset within the document), `length`, and `ids` (little-endian unsigned integers of
    `id_bytes` bytes each). Two bytes cover a vocabulary of up to 65,536 tokens and reduce storage and shuffle size.

    Null or empty text produces one piece containing `eos_id`. Special token strings are encoded as ordinary text.
    Every row produces its own pieces, even with a null or duplicate id; other columns are dropped. The tokenizer
    file is read only on the submitting machine.
    """
    vocabulary = read_vocabulary(tokenizer_path)
    id_dtype = np.dtype(f"<u{id_bytes}")
    if max(eos_id, *vocabulary.values()) > np.iinfo(id_dtype).max:
        raise ValueError(f"the ids do not fit {id_bytes} bytes")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=vocabulary,
            special_tokens={},
        )

        def tokenize_doc(doc_id: int | None, text: bytes | None) -> Iterator[dict]:
            ids = encoding.encode_to_numpy(
                (text or b"").decode(errors="replace"), disallowed_special=()
            )
            ids = np.append(ids, np.uint32(eos_id)).astype(id_dtype, copy=False)
            end_offsets = range(
                len(ids) % max_length or max_length, len(ids) + 1, max_length
            )
            for piece, (start, end) in enumerate(pairwise([0, *end_offsets])):
                chunk = ids[start:end]
                yield {
                    "doc_id": doc_id,
                    "piece": piece,
                    "start": start,
                    "length": len(chunk),
                    "ids": chunk.tobytes(),
                }

        for batch in batches:
            for offset in range(0, len(batch), DOCUMENTS_PER_BATCH):
                rows = batch.slice(offset, DOCUMENTS_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [piece for row in rows for piece in tokenize_doc(**row)],
                    PIECE_SCHEMA,
                )

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
    return texts.mapInArrow(tokenize_batches, from_arrow_schema(PIECE_SCHEMA))
