"""Predefined corpus queries. Each takes a session and a directory of Parquet tables, and returns a DataFrame.

Each query applies one operator to a full table, using the parameters in `defaults`.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tallystar.llm import (
    defaults,
    licenses,
    mixing,
    near_duplicates,
    packing,
    quality_rules,
    tokens,
    vector_search,
)
from tallystar.llm.columns import WORD_PATTERN
from tallystar.llm.license_texts import build_license_catalogue
from tallystar.llm.quality_classifier import score_quality
from tallystar.llm.sharding import assign_shards
from tallystar.llm.toxicity import score_toxicity
from tallystar.sources.scratch import materialize


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_trusted_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality, excluding the holdout fold."""
    return (
        load_table(spark, data_dir, "labels")
        .filter(~defaults.QUALITY_FOLD.held_out())
        .filter("quality = 1")
        .select("doc_id")
    )


def tokenize_with_defaults(
    docs: DataFrame, id_bytes: int = defaults.ID_BYTES
) -> DataFrame:
    """Tokenize documents and split them into pieces, using the default tokenizer and sequence length."""
    tokenizer_path = tokens.resolve_tokenizer_path(defaults.TOKENIZER_FILE)
    return tokens.tokenize_and_split(
        docs,
        tokenizer_path,
        defaults.SEQUENCE_TOKENS,
        defaults.END_OF_DOCUMENT_ID,
        id_bytes,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out of training."""
    scored = score_quality(
        load_table(spark, data_dir, "documents"), load_trusted_doc_ids(spark, data_dir)
    )
    return _select_predictions(
        scored, defaults.QUALITY_FOLD, defaults.QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    train_labels = load_table(spark, data_dir, "labels").filter(
        ~defaults.TOXICITY_FOLD.held_out()
    )
    scored = score_toxicity(load_table(spark, data_dir, "documents"), train_labels)
    return _select_predictions(
        scored, defaults.TOXICITY_FOLD, defaults.TOXICITY_THRESHOLD
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, repetition and compression metrics, and whether it passes the quality rules."""
    return quality_rules.evaluate_rules(
        load_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the common licences and licence notices that each document matches or contains."""
    return licenses.scan_licenses(
        load_table(spark, data_dir, "documents"),
        licenses.compute_license_digests(build_license_catalogue(spark)),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicates.find_duplicate_groups(
        load_table(spark, data_dir, "documents"), defaults.REPORTED_SIMILARITY_PCT
    )


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{WORD_PATTERN}') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM placed QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(run) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.run = b.run AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= {defaults.REPORTED_SIMILARITY_PCT} * (a.n_shingles + b.n_shingles - common)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reachable JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    docs = load_table(spark, data_dir, "documents")
    weights = mixing.assign_cyclic_weights(docs, defaults.SOURCE_WEIGHT_CYCLE)
    plan = mixing.plan_copies(docs, weights, defaults.MIX_SHARE, defaults.MAX_COPIES)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with a checksum of its text after the shuffle.

    `law` names the balancing criterion, which is size in bytes. Shards are not assigned by key, so adding one would
    move every boundary, and `grown_shard` is therefore always null.
    """
    return assign_shards(
        load_table(spark, data_dir, "documents").select("doc_id", "text"),
        defaults.SHARDS,
    ).selectExpr(
        "doc_id",
        "size",
        "crc32(binary(nvl(text, ''))) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in the training sequences, replacing its 32-bit token ids with a checksum."""
    pieces = tokenize_with_defaults(
        load_table(spark, data_dir, "documents"), id_bytes=4
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"),
        defaults.SEQUENCE_TOKENS,
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by quantised inner product, excluding itself."""
    vectors = materialize(
        vector_search.quantise(
            load_table(spark, data_dir, "embeddings"), defaults.QUANTISATION_SCALE
        )
    )
    queries = vectors.filter(col("vec_id") % defaults.QUERY_ID_STEP == 0)
    return vector_search.search(
        vector_search.build_index(vectors), queries, defaults.NEIGHBOURS
    )


NEAREST_VECTORS_SQL = f"""
WITH quantised AS (
    SELECT vec_id, [floor({defaults.QUANTISATION_SCALE} * x::DOUBLE) FOR x IN embedding] AS components
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.components, c.components)::BIGINT AS score
    FROM quantised q JOIN quantised c ON c.vec_id <> q.vec_id WHERE q.vec_id % {defaults.QUERY_ID_STEP} = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= {defaults.NEIGHBOURS}"""


def _select_predictions(
    scored: DataFrame, fold: defaults.HoldoutFold, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        fold.held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
