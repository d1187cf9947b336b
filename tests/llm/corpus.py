"""Small test corpora. All texts are synthetic, and the junk text is intentional."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallystar.model import BIGINT, TEXT, build_schema
from tallystar.sources.literals import create_lookup_table

SYLLABLES = "ba re mi to lun sa ker vo di na pel ur os ti ga wen é ßa".split()
COMMON_WORDS = "the of and to a in is that".split()
# Names that the operators use for their own output or temporary columns.
CLASHING_NAMES = "size row key id score kept copies offset shard position pool version rank host rule _salt".split()


def words(seed: int, word_count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        )
        for _ in range(word_count)
    ]


def make_prose(seed: int, word_count: int = 120) -> str:
    tokens = words(seed, word_count)
    return " ".join(
        f"{' '.join(tokens[start : start + 12]).capitalize()}."
        for start in range(0, word_count, 12)
    )


def make_junk_text(seed: int, word_count: int = 120) -> str:
    tokens = words(seed, word_count)
    return [
        " ".join(f"{word}###" for word in tokens),
        "!! ".join(tokens).upper(),
        " | ".join(tokens),
    ][seed % 3]


LONG_TEXT = make_prose(999, 60_000)
# Covers nulls in every column, blank texts, a very long text, identical texts, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (-1, None, "web"),
    (-2, "", None),
    (-3, " \t\n\v\f\r", "web"),
    (-4, LONG_TEXT, "books"),
    (-5, make_prose(905), "web"),
    (-5, make_prose(905), "web"),
    (-6, make_prose(906), "web"),
    (-7, make_prose(906), None),
    (-8, make_prose(907), "web"),
    (-8, make_prose(908), "books"),
    (None, make_prose(909), "web"),
    (None, None, None),
    (-9, "Ünï\u00a0çode \U0001f6d2 漢字\x00 <|endoftext|>", "Ω"),
]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, source]) rows. The source defaults to "web"."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    return create_lookup_table(
        spark, padded_rows, build_schema(doc_id=BIGINT, text=TEXT, source=TEXT)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("theirs") for name in CLASHING_NAMES})


def sort_nulls_last(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
