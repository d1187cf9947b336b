"""Rule-based quality filtering on word count, repetition and compression ratio.

Text that compresses far better than prose is repetitive; text that compresses far worse is encoded data or noise.
Longer prose compresses better, so the thresholds depend on length. Chunks are checked as well as the full text,
because a repetitive section and a noisy section can average out to a normal ratio.

Each row is evaluated on its own text, so duplicate rows get the same result. A null text is treated as empty and fails.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, struct, when

from tallystar.llm.columns import map_text_bytes

COMPRESSION_LEVEL = 3
SYMBOLS = b"#*$%&|<>"
# Bytes excluded when counting word characters: ASCII whitespace and UTF-8 continuation bytes.
UNCOUNTED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class CompressionBand(NamedTuple):
    """The accepted range of compression ratios (compressed / raw size) for texts of at least `from_bytes` bytes."""

    from_bytes: int
    low: float
    high: float


# Thresholds for prose in scripts with space-delimited words. The lower bounds allow for multi-byte alphabets.
PROSE_COMPRESSION_BANDS = (
    CompressionBand(0, 0.36, 1.00),
    CompressionBand(256, 0.33, 0.85),
    CompressionBand(512, 0.30, 0.76),
    CompressionBand(1024, 0.26, 0.68),
    CompressionBand(2048, 0.23, 0.62),
    CompressionBand(4096, 0.20, 0.58),
    CompressionBand(16384, 0.17, 0.55),
    CompressionBand(65536, 0.14, 0.53),
)


@dataclass(frozen=True)
class QualityRules:
    """Filter thresholds. `max_repeat_pct` is a percentage of words; `max_odd_chunk_pct` is a percentage of chunks."""

    min_words: int = 50
    max_repeat_pct: int = 50
    bands: Sequence[CompressionBand] = PROSE_COMPRESSION_BANDS
    chunk_bytes: int = 2048
    max_odd_chunk_pct: int = 20


def evaluate_rules(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add or overwrite the following metric and flag columns, without a shuffle.

    - `n_words`: word count; `word_chars`: code points in words; `n_symbols`: characters in `#*$%&|<>`
    - `n_dup_lines`: non-blank lines that duplicate an earlier line
    - `n_repeat_words`: words covered by a trigram that occurs more than once
    - `compression_ratio`: ratio for the full text, null if the text is empty
    - `n_chunks`: chunk count, 0 if the text is shorter than a chunk; `n_odd_chunks`: chunks outside their band
    - `base_failed`: too few words or too many repeated words; `kept`: passes the base and both compression rules
    """
    count_schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    compute_stats = partial(_compute_text_stats, chunk_bytes=rules.chunk_bytes)
    stats = map_text_bytes(
        compute_stats, f"{count_schema}, ratio double, chunk_ratios array<double>"
    )

    chunk_ratios = stats["chunk_ratios"]
    num_outlier_chunks = F.size(
        F.filter(
            chunk_ratios,
            lambda ratio: ~_in_compression_band(
                ratio, lit(rules.chunk_bytes), rules.bands
            ),
        )
    )
    num_words = stats["n_words"]
    base_failed = (num_words < rules.min_words) | (
        100 * stats["n_repeat_words"] > rules.max_repeat_pct * num_words
    )
    full_text_passes = coalesce(
        _in_compression_band(stats["ratio"], octet_length("text"), rules.bands),
        lit(False),
    )
    chunks_pass = 100 * num_outlier_chunks <= rules.max_odd_chunk_pct * F.size(
        chunk_ratios
    )
    return docs.withColumns(
        {
            **{name: stats[name] for name in COUNT_COLUMNS},
            "base_failed": base_failed,
            "kept": ~base_failed & full_text_passes & chunks_pass,
            "compression_ratio": stats["ratio"],
            "n_chunks": F.size(chunk_ratios),
            "n_odd_chunks": num_outlier_chunks,
        }
    )


def filter_by_rules(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass `evaluate_rules`, preserving all columns regardless of their names."""
    return (
        evaluate_rules(docs.select("text", struct("*").alias("row")), rules)
        .filter("kept")
        .select("row.*")
    )


def _in_compression_band(
    ratio: Column, size: Column, bands: Sequence[CompressionBand]
) -> Column:
    in_band = lit(True)
    for band in sorted(bands):
        in_band = when(
            size >= band.from_bytes, ratio.between(band.low, band.high)
        ).otherwise(in_band)
    return in_band


def _compute_text_stats(text: bytes, chunk_bytes: int) -> dict:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    compress = zstandard.ZstdCompressor(level=COMPRESSION_LEVEL).compress
    # The last chunk overlaps the previous one so that every chunk has the length its compression band assumes.
    last_offset = len(text) - chunk_bytes
    offsets = (
        [*range(0, last_offset, chunk_bytes), last_offset] if last_offset >= 0 else []
    )
    return {
        "n_words": len(words),
        "word_chars": len(text.translate(None, UNCOUNTED_BYTES)),
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "ratio": len(compress(text)) / len(text) if text else None,
        "chunk_ratios": [
            len(compress(text[offset : offset + chunk_bytes])) / chunk_bytes
            for offset in offsets
        ],
    }


def _count_repeated_words(words: list[bytes]) -> int:
    """Count words covered by a repeated trigram. N-grams get integer ids rather than hashes, so the count is exact."""
    if len(words) < 3:
        return 0
    word_ids = np.fromiter(map({}.setdefault, words, count()), np.int64, len(words))
    _, bigram_ids = np.unique(
        word_ids[:-2] * len(words) + word_ids[1:-1], return_inverse=True
    )
    _, trigram_ids, trigram_counts = np.unique(
        bigram_ids * len(words) + word_ids[2:], return_inverse=True, return_counts=True
    )
    return np.count_nonzero(np.convolve(trigram_counts[trigram_ids] > 1, [1, 1, 1]))
