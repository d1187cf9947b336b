"""Test shard assignment against a sequential running sum and verify the written shard files."""

import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallystar.llm import queries
from tallystar.llm.sharding import assign_shards, write_shards
from tallystar.session import using_settings
from tests.compare import rows, sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_nulls_last, make_prose
from tests.plans import get_executed_plan


def test_shard_assignment_matches_sequential_running_sum(spark, sample_folder):
    docs = sorted_rows(
        queries.load_table(spark, sample_folder, "documents"), "doc_id", "text"
    )
    sizes = [len(text.encode()) + 8 for _, text in docs]
    expected, running_total, row_counts, shard_sizes = [], 0, Counter(), Counter()
    for (doc_id, text), size in zip(docs, sizes):
        shard = (2 * running_total + size) * 24 // (2 * sum(sizes))
        expected.append(
            (
                doc_id,
                size,
                zlib.crc32(text.encode()),
                "bytes",
                shard,
                row_counts[shard],
                None,
            )
        )
        running_total, row_counts[shard], shard_sizes[shard] = (
            running_total + size,
            row_counts[shard] + 1,
            shard_sizes[shard] + size,
        )
    with using_settings(spark, {"spark.sql.shuffle.partitions": 13}):
        assert sorted_rows(queries.shard_assignment(spark, sample_folder)) == expected
    assert len(shard_sizes) == 24 and all(
        abs(shard_size - running_total / 24) < max(sizes)
        for shard_size in shard_sizes.values()
    )


def test_assigns_contiguous_slots_to_edge_case_rows(odd_docs, no_docs):
    sharded_rows = assign_shards(odd_docs, 500).orderBy("shard", "slot").collect()
    assert sort_nulls_last(
        (row.doc_id, row.text, row.source) for row in sharded_rows
    ) == sort_nulls_last(EDGE_CASE_ROWS)
    assert [row.doc_id for row in sharded_rows] == [
        None,
        None,
        -9,
        -8,
        -8,
        -7,
        -6,
        -5,
        -5,
        -4,
        -3,
        -2,
        -1,
    ]
    assert all(
        row.size == len((row.text or "").encode()) + 8 and row.key == "theirs"
        for row in sharded_rows
    )
    row_counts = Counter(row.shard for row in sharded_rows)
    assert [row.slot for row in sharded_rows] == [
        slot for count in row_counts.values() for slot in range(count)
    ]
    assert rows(assign_shards(no_docs, 3)) == []
    with pytest.raises(ValueError, match="at least 1"):
        assign_shards(odd_docs, 0)


def test_skewed_key_spans_partitions_and_output_files_preserve_order(spark, target):
    docs_df = documents(
        spark,
        [
            (doc_id, make_prose(doc_id, 30), "web" if doc_id % 9 else "books")
            for doc_id in range(400)
        ],
    )
    sharded_df = assign_shards(docs_df, 3, order_by=["source"])
    assert (
        max(
            count
            for _, count in rows(
                sharded_df.groupBy(spark_partition_id()).agg(F.count("slot"))
            )
        )
        < 150
    )
    assert get_executed_plan(sharded_df).count("Exchange") == 1

    write_shards(sharded_df, target)
    files = sorted(Path(target).glob("shard=*/*.parquet"))
    written_rows = [
        (text,) for file in files for text in pq.read_table(file)["text"].to_pylist()
    ]
    assert written_rows == rows(sharded_df.orderBy("shard", "slot"), "text")
