"""License detection by matching digests of normalized text.

Normalization keeps only letters and digits, case-folds them, removes copyright lines and unifies equivalent
spellings. Line wrapping, comment markers, bullets and punctuation therefore do not affect the digest, but a changed
word does, so a modified license never matches the original. Each document is matched as a whole, by paragraph and by
line. This detects standalone notices within other text, but not mentions inside a sentence.
"""

import hashlib
import re
import unicodedata
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lower, sort_array, struct, when

from tallystar.llm.columns import map_text_bytes
from tallystar.operators.joins import lookup_join
from tallystar.sources.scratch import materialize

# Maps spelling variants in license texts to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "licencing": "licensing",
    "merchantibility": "merchantability",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "programme": "program",
    "recognised": "recognized",
    "sublicence": "sublicense",
    "v": "version",
    "whilst": "while",
}
TOKEN_PATTERN = re.compile(r"[^\W\d_]+|\d+|&")
# Matches copyright statements, but not wrapped sentences or list items that happen to start the same way.
COPYRIGHT_LINE_PATTERN = re.compile(
    r"\W*(?:©|\(c\)\s*\d{4}|copyright\b\s*(?:©|\(c\)|[<\[{]|.*\b\d{4}\b))"
)
MAX_COPYRIGHT_LINE_LENGTH = 200
# This line is part of the copyright statement when it precedes a license, but counts as a notice on its own.
RIGHTS_RESERVED = "allrightsreserved"


def compute_license_digests(catalogue: DataFrame) -> DataFrame:
    """Build a `digest` to `license` lookup from `license` and `text` rows, keeping the name that sorts first per digest."""
    digests = catalogue.select(
        "license",
        map_text_bytes(lambda text: _split_segments(text)[0]["digest"], "binary").alias(
            "digest"
        ),
    )
    return materialize(
        digests.dropna().groupBy("digest").agg(F.min("license").alias("license"))
    )


def scan_licenses(docs: DataFrame, license_digests: DataFrame) -> DataFrame:
    """Match documents against the output of `compute_license_digests`.

    Only digests are joined, and only matches are shuffled. Output columns:

    - `doc_id` and `digest`: the SHA-256 of the normalized text, or null if the text is null or normalizes to empty
    - `license`: the license matching the full text, otherwise null
    - `licenses`: all detected licenses, sorted
    - `matches`: each match with its 1-based `first_line` and `last_line`

    Rows are deduplicated by `doc_id`, which may be null, and `digest`. Other input columns are ignored.
    """
    segments = map_text_bytes(
        _split_segments,
        "array<struct<first_line: int, last_line: int, digest: binary>>",
    )
    segmented_docs = docs.select("doc_id", segments.alias("units")).selectExpr(
        "doc_id", "units[0].digest AS whole", "units"
    )
    # Use an outer explode: a plain one makes Spark add a non-empty filter, which computes every digest twice.
    candidates = segmented_docs.selectExpr(
        "doc_id", "whole", "posexplode_outer(units) AS (place, unit)"
    )
    candidates = candidates.selectExpr(
        "doc_id", "whole", "place = 0 AS entire", "unit.*"
    )
    matched = lookup_join(
        candidates, license_digests, ["digest"], "left", spread_by="doc_id"
    ).filter("entire OR license IS NOT NULL")
    match = when(
        col("license").isNotNull(), struct("first_line", "last_line", "license")
    )
    return matched.groupBy("doc_id", lower(F.hex("whole")).alias("digest")).agg(
        F.max(when(col("entire"), col("license"))).alias("license"),
        sort_array(collect_set("license")).alias("licenses"),
        sort_array(collect_set(match)).alias("matches"),
    )


def _split_segments(text: bytes) -> list[dict]:
    """Return the line range and digest of the full text, then of each paragraph and line, skipping duplicate ranges."""
    lines = (
        unicodedata.normalize("NFKC", text.decode(errors="replace"))
        .casefold()
        .split("\n")
    )
    tokens = [TOKEN_PATTERN.findall(line) for line in lines]
    normalized_lines = [
        (
            ""
            if _is_copyright_line(line)
            else "".join(map(EQUIVALENT_SPELLINGS.get, words, words))
        )
        for line, words in zip(lines, tokens)
    ]
    spans = [(0, len(lines) - 1)]
    for has_words, paragraph in groupby(
        range(len(lines)), key=lambda index: bool(tokens[index])
    ):
        if has_words and (
            line_indices := [index for index in paragraph if normalized_lines[index]]
        ):
            spans += [
                (line_indices[0], line_indices[-1]),
                *zip(line_indices, line_indices),
            ]
    return [
        {
            "first_line": first + 1,
            "last_line": last + 1,
            "digest": _digest(normalized_lines[first : last + 1]),
        }
        for first, last in dict.fromkeys(spans)
    ]


def _is_copyright_line(line: str) -> bool:
    return len(line) <= MAX_COPYRIGHT_LINE_LENGTH and bool(
        COPYRIGHT_LINE_PATTERN.match(line)
    )


def _digest(normalized_lines: list[str]) -> bytes | None:
    normalized_text = "".join(
        line for line in normalized_lines if line != RIGHTS_RESERVED
    ) or "".join(normalized_lines)
    return (
        hashlib.sha256(normalized_text.encode()).digest() if normalized_text else None
    )
