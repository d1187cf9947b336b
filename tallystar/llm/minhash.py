"""Text shingling and one-permutation MinHash signatures with LSH banding.

Shingles are word n-grams with A-Z lowercased, represented by a 64-bit hash. The same hash assigns a shingle to a bin
and ranks it within that bin, so a signature takes one pass instead of one per value. Empty bins copy the first
non-empty bin in their own random probe order, using optimal densification (Shrivastava, 2017).
"""

from functools import partial

import numpy as np
import xxhash
from pyspark.sql import Column

from tallystar.llm.columns import map_text_bytes

NUM_BANDS = 32
MAX_BAND_LENGTH = 16
MAX_FALSE_NEGATIVE_RATE = 1e-4
# The increment and the two multipliers of the SplitMix64 generator.
INCREMENT, FIRST_MULTIPLIER, SECOND_MULTIPLIER = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def choose_band_length(similarity: float) -> int:
    """Return the largest band length with a false negative rate below `MAX_FALSE_NEGATIVE_RATE` at this similarity."""
    lengths = range(1, MAX_BAND_LENGTH + 1)
    return max(
        (
            length
            for length in lengths
            if (1 - similarity**length) ** NUM_BANDS < MAX_FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def shingle_set(shingle_words: int) -> Column:
    """Return the distinct shingle hashes of `text`."""
    return map_text_bytes(
        lambda text: shingle_hashes(text, shingle_words).view(np.int64), "array<long>"
    )


def sketch(shingle_words: int, similarity: float) -> Column:
    """Compute the sketch of `text`: `n_shingles`, a 128-bit `digest` of the shingle set and LSH `buckets`, one per band."""
    probes = build_probe_order(NUM_BANDS * choose_band_length(similarity))
    sketch_func = partial(_compute_sketch, shingle_words=shingle_words, probes=probes)
    return map_text_bytes(
        sketch_func, "n_shingles long, digest binary, buckets array<long>"
    )


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the distinct shingle hashes in ascending order.

    A text with fewer than `shingle_words` words yields one shingle, or none if it has no words.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    shingles = word_hashes
    for offset in range(1, min(shingle_words, len(words))):
        shingles = _mix_bits(shingles[:-1]) + word_hashes[offset:]
    shingles = np.sort(shingles)
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def build_probe_order(num_bins: int) -> np.ndarray:
    """Build a matrix whose entry (i, j) is the rank of bin j in the probe order used when bin i is empty."""
    random_values = _mix_bits(
        np.arange(num_bins * num_bins, dtype=np.uint64) * INCREMENT
    )
    return random_values.reshape(num_bins, num_bins).argsort(axis=1).astype(np.uint16)


def compute_signature(shingles: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """Compute the densified MinHash signature of a sorted, non-empty shingle set.

    Two signatures match in a bin with probability equal to the Jaccard similarity of their sets.
    """
    num_bins = len(probes)
    bin_starts = shingles.searchsorted(
        np.arange(num_bins, dtype=np.uint64) * np.uint64(2**64 // num_bins)
    )
    is_filled = bin_starts < np.append(bin_starts[1:], len(shingles))
    filled_bins = np.flatnonzero(is_filled)
    empty_bins = np.flatnonzero(~is_filled)
    bin_starts[empty_bins] = bin_starts[
        filled_bins[probes[empty_bins].take(filled_bins, axis=1).argmin(axis=1)]
    ]
    return shingles[bin_starts]


def _compute_sketch(text: bytes, shingle_words: int, probes: np.ndarray) -> dict:
    shingles = buckets = shingle_hashes(text, shingle_words)
    if len(shingles):
        salted_signature = (
            compute_signature(shingles, probes)
            + np.arange(len(probes), dtype=np.uint64) * INCREMENT
        )
        buckets = _mix_bits(salted_signature).reshape(NUM_BANDS, -1).sum(axis=1)
    digest = xxhash.xxh3_128_digest(shingles.tobytes())
    return {
        "n_shingles": len(shingles),
        "digest": digest,
        "buckets": buckets.view(np.int64),
    }


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * SECOND_MULTIPLIER
    return values ^ (values >> 31)
