"""Default corpus preparation parameters, shared by the built-in queries and the pipeline."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, crc32

from tallystar.llm.urls import ALLOW, BLOCK, UrlRule


class HoldoutFold(NamedTuple):
    """A fold of documents whose labels are held out of training for classifier evaluation."""

    folds: int
    remainder: int

    def held_out(self) -> Column:
        """Return whether a document belongs to this fold, based on the CRC32 of `doc_id` cast to a string."""
        return (
            crc32(col("doc_id").cast("string").cast("binary")) % self.folds
            == self.remainder
        )


QUALITY_FOLD = HoldoutFold(5, 0)
QUALITY_THRESHOLD = 0.3
TOXICITY_FOLD = HoldoutFold(3, 1)
TOXICITY_THRESHOLD = 0.7

REPORTED_SIMILARITY_PCT = 85
DROPPED_SIMILARITY_PCT = 80

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
MIX_SHARE = 1.5
MAX_COPIES = 2

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
ID_BYTES = 2
SEQUENCE_TOKENS = 1024
SHARDS = 24

QUANTISATION_SCALE = 256
QUERY_ID_STEP = 50
NEIGHBOURS = 5

URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
