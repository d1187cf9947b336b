"""Group near-duplicate documents with MinHash LSH and keep one document per group.

Two documents share an edge if the Jaccard similarity of their shingle sets is at least `similarity_pct` percent, and
groups are the connected components. Signatures only generate candidate pairs; each is verified on the full sets.

1. Documents with identical sets are collapsed, so any number of exact duplicates costs one row.
2. In each LSH bucket, every member is compared with the most representative one, the centre. These star graphs
   produce at most one candidate pair per document and band, regardless of bucket size.
3. Two members can match even if neither matches the centre, so buckets that still span several components are
   resolved exactly. Members that share too few shingles with other components are pruned by counting; the rest are
   compared in further star graphs, within tiles of bounded size.

An edge can therefore be missed only if its two sets share no bucket; see `minhash.choose_band_length`.

A null text or one with no words has an empty set and matches nothing. A row with a null id also matches nothing: it
has no group and is kept. Rows that share an id are treated as one document, represented by the longest text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    min_by,
    pmod,
    size,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallystar.llm import minhash
from tallystar.llm.components import connected_components
from tallystar.operators.joins import lookup_join
from tallystar.operators.ranking import top_n_per_group
from tallystar.session import get_shuffle_partitions
from tallystar.sources.scratch import materialize

BLOCK_SHINGLES = 200_000
# Each document counts as at least this many shingles, which bounds a tile's document count as well as its shingles.
LEAST_SHINGLES_COUNTED = 100


def find_duplicate_groups(
    docs: DataFrame,
    similarity_pct: int = 80,
    shingle_words: int = 5,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (its group's smallest id) and `kept` (true for that id).

    A tile holds two blocks of up to about `block_shingles` shingles, bounding task size without skipping comparisons.
    """
    unique_docs = _deduplicate_by_id(texts := docs.select("doc_id", "text"))
    groups = _group_unique_docs(
        unique_docs, similarity_pct, shingle_words, block_shingles
    )
    if unique_docs is texts:
        return groups
    groups = materialize(groups)
    return lookup_join(docs.select("doc_id"), groups, ["doc_id"]).union(
        groups.filter("doc_id IS NULL")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity_pct: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each group, with its columns unchanged. Duplicate ids keep one row."""
    unique_docs = _deduplicate_by_id(docs)
    groups = _group_unique_docs(
        unique_docs, similarity_pct, shingle_words, BLOCK_SHINGLES
    )
    return _filter_by_ids(
        unique_docs,
        materialize(groups.filter("NOT kept").select("doc_id")),
        "left_anti",
    ).select("row.*")


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the longest text for each id. Return `docs` itself if there are no duplicate ids."""
    duplicate_ids = materialize(
        docs.select("doc_id")
        .dropna()
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .drop("count")
    )
    if duplicate_ids.isEmpty():
        return docs
    longest_first = [length("row.text").desc(), col("row.text"), to_json("row")]
    longest_rows = top_n_per_group(
        _filter_by_ids(docs, duplicate_ids, "left_semi"),
        ["doc_id"],
        longest_first,
        1,
        "turn",
    )
    return materialize(
        _filter_by_ids(docs, duplicate_ids, "left_anti")
        .select("row")
        .union(longest_rows.select("row"))
    ).select("row.*")


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join `docs` with `ids`, wrapping each document in a `row` struct to avoid name collisions."""
    rows = docs.select(
        "doc_id", xxhash64("text").alias("version"), struct("*").alias("row")
    )
    return lookup_join(rows, ids, ["doc_id"], how, spread_by="version")


def _group_unique_docs(
    docs: DataFrame, similarity_pct: int, shingle_words: int, block_shingles: int
) -> DataFrame:
    """Implement `find_duplicate_groups` for documents with unique ids."""
    sketch = minhash.sketch(shingle_words, similarity_pct / 100)
    sketches = materialize(
        docs.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")
    )
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    unique_sketches = materialize(
        valid_sketches.groupBy("digest", "buckets").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        )
    )

    star_edges = materialize(_build_star_edges(unique_sketches))
    candidate_ids = materialize(
        star_edges.selectExpr("explode(array(doc_id, centre)) AS doc_id").distinct()
    )
    texts = lookup_join(
        docs.select("doc_id", "text").dropna(), candidate_ids, ["doc_id"], "left_semi"
    )
    shingle_sets = materialize(
        texts.select("doc_id", minhash.shingle_set(shingle_words).alias("shingles"))
    )

    roots = connected_components(
        _verify_star_edges(star_edges, shingle_sets, similarity_pct)
    )
    link_candidates = materialize(
        _filter_link_candidates(
            materialize(_find_unresolved_docs(star_edges, roots)),
            shingle_sets,
            similarity_pct,
        )
    )
    if not link_candidates.isEmpty():
        roots = connected_components(
            roots.union(
                _links_in_tiles(
                    link_candidates, shingle_sets, similarity_pct, block_shingles
                )
            )
        )

    digest_roots = unique_sketches.join(
        roots.toDF("doc_id", "root"), "doc_id", "left"
    ).filter("copies > 1 OR root IS NOT NULL")
    digest_roots = materialize(
        digest_roots.selectExpr("digest", "coalesce(root, doc_id) AS root")
    )
    component_expr = "if(doc_id IS NULL, NULL, coalesce(root, doc_id))"
    return lookup_join(
        sketches, digest_roots, ["digest"], "left", spread_by="doc_id"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        f"{component_expr} AS component_id",
        f"doc_id <=> {component_expr} AS kept",
    )


def _build_star_edges(unique_sketches: DataFrame) -> DataFrame:
    """Pair each bucket's `centre` with each of its other members, with the total bucket size in `members`.

    The centre is the member whose buckets have the largest total size. Among edited copies this is the original,
    which connects them all even when they are too dissimilar to match each other.
    """
    members = unique_sketches.select("doc_id", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        members.groupBy("bucket").agg(count("*").alias("members")).filter("members > 1")
    )
    total_bucket_size = F.sum("members").over(Window.partitionBy("doc_id"))
    members = materialize(
        lookup_join(members, shared_buckets, ["bucket"], spread_by="doc_id").withColumn(
            "company", total_bucket_size
        )
    )
    centres = materialize(
        members.groupBy("bucket").agg(_argmax("company", "doc_id").alias("centre"))
    )
    return lookup_join(
        members.drop("company"), centres, ["bucket"], spread_by="doc_id"
    ).filter("doc_id <> centre")


def _argmax(amount: str, key: str) -> Column:
    """Return an aggregate that selects the `key` with the largest `amount`, breaking ties by smallest key."""
    return min_by(key, struct(-col(amount), key))


def _verify_star_edges(
    star_edges: DataFrame, shingle_sets: DataFrame, similarity_pct: int
) -> DataFrame:
    candidates = (
        star_edges.select("doc_id", "centre").distinct().join(shingle_sets, "doc_id")
    )
    pairs = lookup_join(
        candidates,
        shingle_sets.toDF("centre", "centre_shingles"),
        ["centre"],
        spread_by="doc_id",
    )
    intersection_size = size(array_intersect("shingles", "centre_shingles")).cast(
        "long"
    )
    size_sum = size("shingles").cast("long") + size("centre_shingles")
    return pairs.filter(
        _meets_jaccard_threshold(intersection_size, size_sum, similarity_pct)
    ).select("doc_id", "centre")


def _meets_jaccard_threshold(intersection_size, size_sum, similarity_pct: int):
    """Check whether two sets meet the Jaccard threshold, given their intersection size and the sum of their sizes."""
    return (100 + similarity_pct) * intersection_size >= similarity_pct * size_sum


def _find_unresolved_docs(star_edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return `home`, `doc_id` and `root` for non-centre members of buckets where they span several components."""
    members = star_edges.filter("members > 2").join(
        roots.toDF("doc_id", "root"), "doc_id", "left"
    )
    return _merge_mixed_buckets(
        members.selectExpr("bucket", "doc_id", "coalesce(root, doc_id) AS root")
    )


def _merge_mixed_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span several components, replacing `bucket` with a merged bucket id, `home`.

    Buckets with the same largest component are merged under its root to avoid repeating comparisons across bands.
    """
    component_sizes = members.groupBy("bucket", "root").count()
    buckets = component_sizes.groupBy("bucket").agg(
        _argmax("count", "root").alias("home"), count("*").alias("groups")
    )
    mixed_buckets = materialize(buckets.filter("groups > 1").select("bucket", "home"))
    return (
        lookup_join(members, mixed_buckets, ["bucket"], spread_by="doc_id")
        .drop("bucket")
        .distinct()
    )


def _filter_link_candidates(
    unresolved_docs: DataFrame, shingle_sets: DataFrame, similarity_pct: int
) -> DataFrame:
    """Keep unresolved documents that share enough shingles with other components to match, and add their `size`.

    This needs only one count per shingle, and prunes buckets of dissimilar documents that share boilerplate. A merged
    bucket's smallest member gives a lower bound on the size of any match, which also prunes copies that fall just
    below the threshold.
    """
    doc_sets = (
        unresolved_docs.select("doc_id", "root")
        .distinct()
        .join(shingle_sets, "doc_id")
        .withColumn("size", size("shingles"))
    )
    doc_shingles = doc_sets.select(
        "doc_id", "root", "size", explode("shingles").alias("shingle")
    )
    shingle_flags = doc_shingles.groupBy("shingle").agg(
        (F.min("root") != F.max("root")).alias("in_several_groups")
    )
    shared_shingles = materialize(
        shingle_flags.filter("in_several_groups").select("shingle")
    )
    overlap_counts = (
        lookup_join(
            doc_shingles, shared_shingles, ["shingle"], "left_semi", spread_by="doc_id"
        )
        .groupBy("doc_id", "size")
        .count()
    )
    candidates = materialize(
        unresolved_docs.join(
            overlap_counts.filter(f"100 * count >= {similarity_pct:d} * size"), "doc_id"
        )
    )
    min_sizes = materialize(
        candidates.groupBy("home").agg(F.min("size").cast("long").alias("smallest"))
    )
    can_meet_threshold = _meets_jaccard_threshold(
        col("count"), col("size") + col("smallest"), similarity_pct
    )
    remaining = lookup_join(candidates, min_sizes, ["home"], spread_by="doc_id").filter(
        can_meet_threshold
    )
    return _merge_mixed_buckets(
        remaining.selectExpr("home AS bucket", "doc_id", "root", "size")
    )


def _links_in_tiles(
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity_pct: int,
    block_shingles: int,
) -> DataFrame:
    """Find edges between the components in each merged bucket (`home`).

    Documents outside the bucket's main component are hashed into the first `visitor_blocks` blocks, and the main
    component into the rest. Each of those first blocks forms a tile with every other block; documents in the main
    component are already connected and need no comparison with each other. A bucket with a large fraction of all
    members gets smaller blocks, so that its tiles cover about the same fraction of the partitions.
    """
    num_partitions = get_shuffle_partitions(shingle_sets.sparkSession)
    effective_size = greatest("size", lit(LEAST_SHINGLES_COUNTED))
    target_blocks = sqrt(
        2
        * num_partitions
        * F.sum(effective_size)
        / (members.agg(F.sum(effective_size)).first()[0] or 1)
    )
    block_capacity = least(F.sum(effective_size) / target_blocks, lit(block_shingles))
    is_external = col("root") != col("home")
    block_counts = members.groupBy("home").agg(
        ceil(F.sum(when(is_external, effective_size)) / block_capacity).alias(
            "visitor_blocks"
        ),
        coalesce(
            ceil(F.sum(when(~is_external, effective_size)) / block_capacity), lit(1)
        ).alias("own_blocks"),
    )
    block_assignments = lookup_join(
        members, block_counts.filter("visitor_blocks > 0"), ["home"], spread_by="doc_id"
    ).selectExpr(
        "*",
        "if(root <> home, pmod(xxhash64(doc_id), visitor_blocks), visitor_blocks + pmod(xxhash64(doc_id), own_blocks))"
        " AS block",
        "if(root <> home, visitor_blocks + own_blocks, visitor_blocks) AS partners",
    )
    paired = block_assignments.join(shingle_sets, "doc_id").withColumn(
        "partner", expr("explode(sequence(0, partners - 1))")
    )
    tiled = paired.filter("partner <> block").selectExpr(
        "home",
        "least(block, partner) * (visitor_blocks + own_blocks) + greatest(block, partner) AS tile",
        "block < partner AS in_lower_block",
        "root",
        "shingles",
    )
    # Partition each bucket's tiles round-robin. They are small but CPU-heavy, so they must not be coalesced by size.
    partition_id = pmod(F.hash("home") + col("tile"), lit(num_partitions)).cast("int")
    tiles = (
        tiled.withColumn("task", partition_id)
        .repartitionById(num_partitions, "task")
        .groupBy("task", "home", "tile")
    )
    return tiles.applyInArrow(
        lambda tile: _find_tile_edges(tile, similarity_pct), "node long, root long"
    )


def _find_tile_edges(tile: pa.Table, similarity_pct: int) -> pa.Table:
    """Compare each document in the lower block with the whole tile, returning only edges that merge two components."""
    shingle_sets = tile["shingles"].combine_chunks()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    offsets = sizes.cumsum() - sizes
    unique_shingles, shingle_ids = np.unique(
        shingle_sets.flatten().to_numpy(), return_inverse=True
    )

    roots = tile["root"].to_numpy().copy()
    source_roots = []
    target_roots = []
    for centre in np.flatnonzero(tile["in_lower_block"]):
        centre_mask = np.zeros(len(unique_shingles), np.int32)
        centre_mask[shingle_ids[offsets[centre] : offsets[centre] + sizes[centre]]] = 1
        intersection_sizes = np.add.reduceat(
            centre_mask.take(shingle_ids), offsets, dtype=np.int32
        ).astype(np.int64)
        matched_roots = np.setdiff1d(
            roots[
                _meets_jaccard_threshold(
                    intersection_sizes, sizes + sizes[centre], similarity_pct
                )
            ],
            roots[centre],
        )
        source_roots += matched_roots.tolist()
        target_roots += [int(roots[centre])] * len(matched_roots)
        roots[np.isin(roots, matched_roots)] = roots[centre]
    return pa.table(
        {
            "node": pa.array(source_roots, pa.int64()),
            "root": pa.array(target_roots, pa.int64()),
        }
    )
