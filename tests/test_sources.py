"""Tests for typed loading, CSV round trips, store releases and database reads."""

import csv
import datetime as dt
import io
import random
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from tallystar import Store, load_star, load_table
from tallystar.errors import ConcurrentWriteError, DataCheckError, SchemaError
from tallystar.model import (
    BIGINT,
    DATE,
    MONEY,
    SCHEMAS,
    STAR_TABLES,
    TEXT,
    build_schema,
)
from tallystar.plans import exports
from tallystar.session import using_settings
from tallystar.sources.csv_pieces import MAX_UNSPLIT_BYTES_SETTING
from tallystar.sources.formats import FORMATS, export_csv, read_csv
from tallystar.sources.literals import create_lookup_table
from tallystar.sources.scratch import create_scratch_folder, get_shared_folder
from tallystar.sources.store import partition_by_label
from tests.awkward import EDGE_CASE_NAMES
from tests.builders import feed_entry, line, money, write_table
from tests.compare import rows, sorted_rows


def test_missing_column_uses_default_or_raises(spark, star_of, target):
    star = star_of(line("2025-01-31", 10, discount_amt=money(1)))
    star.fact.drop("discount_amt").write.parquet(f"{target}/fact_sales.parquet")
    star["dim_date"].drop("is_month_end").write.parquet(f"{target}/dim_date.parquet")
    star["dim_region"].drop("country").write.parquet(f"{target}/dim_region.parquet")
    loaded_star = load_star(spark, target)
    assert rows(loaded_star.fact, "discount_amt") == [(0,)]
    assert rows(loaded_star["dim_date"].select("is_month_end").distinct()) == [(0,)]
    with pytest.raises(SchemaError, match="dim_region lacks required columns: country"):
        loaded_star["dim_region"]
    with pytest.raises(FileNotFoundError, match="dim_channel"):
        loaded_star["dim_channel"]


def write_mixed_schema_files(
    folder: Path, file_format: str, count: int, drop_index: int, drop_column: str
) -> None:
    """Write `count` single-row files, omitting `drop_column` from the file at `drop_index`.

    Each row has a discount of 1 and a transaction ID equal to its file index.
    """
    folder = folder / f"fact_sales.{file_format}"
    folder.mkdir()
    for i in range(count):
        record = line("2025-01-31", 10, transaction_id=i, discount_amt=money(1))
        table = pa.Table.from_pylist([record], to_arrow_schema(SCHEMAS["fact_sales"]))
        write = pq.write_table if file_format == "parquet" else pyarrow.csv.write_csv
        write(
            table.drop_columns([drop_column] if i == drop_index else []),
            folder / f"day {i:02d}+.{file_format}",
        )


MIXED_SCHEMA_CASES = [
    (fmt, n, i)
    for fmt, n in [("parquet", 2), ("parquet", 12), ("csv", 3)]
    for i in (0, n - 1)
]


@pytest.mark.parametrize("file_format, count, odd_place", MIXED_SCHEMA_CASES)
def test_default_discount_applies_only_to_file_missing_the_column(
    spark, tmp_path, file_format, count, odd_place
):
    write_mixed_schema_files(tmp_path, file_format, count, odd_place, "discount_amt")
    discounts = sorted_rows(
        load_star(spark, str(tmp_path)).fact, "transaction_id", "discount_amt"
    )
    assert discounts == [(i, int(i != odd_place)) for i in range(count)]


@pytest.mark.parametrize("file_format, count, odd_place", MIXED_SCHEMA_CASES)
def test_missing_required_column_in_any_file_raises(
    spark, tmp_path, file_format, count, odd_place
):
    write_mixed_schema_files(tmp_path, file_format, count, odd_place, "net_revenue")
    with pytest.raises(
        SchemaError, match=rf"lacks required columns: net_revenue .*{odd_place:02d}\+"
    ):
        load_star(spark, str(tmp_path)).fact


def test_nulls_in_many_files_are_not_treated_as_missing_columns(spark, tmp_path):
    for i in range(12):
        entries = [feed_entry(i, "2026-01-01", None, None)]
        write_table(
            tmp_path / "sales_feed.parquet" / f"{i}.parquet", "sales_feed", entries
        )
    assert load_table(spark, str(tmp_path), "sales_feed").count() == 12


def test_csv_allows_reordered_and_extra_columns(spark, tmp_path):
    (tmp_path / "dim_channel.csv").write_text(
        '"Channel_Name",note,channel_id\nOnline,x,1\n'
    )
    assert rows(load_table(spark, str(tmp_path), "dim_channel")) == [(1, "Online")]


@pytest.fixture
def in_small_blocks(spark):
    with using_settings(
        spark,
        {MAX_UNSPLIT_BYTES_SETTING: 1000, "spark.sql.files.maxPartitionBytes": 300},
    ):
        yield


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_multiline_csv_files_are_split_across_partitions(
    spark, tmp_path, in_small_blocks, line_end
):
    rng = random.Random(1)
    names = [
        "".join(rng.choices(['"', ",", "\n", "\r\n", " ", "é"], k=rng.randint(1, 9)))
        for _ in range(150)
    ]
    names[70:72] = ["a line\n" * 150, "x" * 1000]
    channels = list(enumerate(names))
    reordered = [
        ("channel_name", "channel_id"),
        *((name, -1 - key) for key, name in channels),
    ]
    (folder := tmp_path / "dim_channel.csv").mkdir()
    for i, records in enumerate(
        [[("channel_id", "channel_name"), *channels], reordered]
    ):
        csv.writer(buffer := io.StringIO(), lineterminator=line_end).writerows(records)
        (folder / f"part {i}.csv").write_bytes(
            buffer.getvalue().removesuffix(line_end).encode("utf-8-sig")
        )

    split_df = load_table(spark, str(tmp_path), "dim_channel")
    with using_settings(spark, {MAX_UNSPLIT_BYTES_SETTING: 10**9}):
        unsplit_df = load_table(spark, str(tmp_path), "dim_channel")
    data = sorted([*channels, *((key, name) for name, key in reordered[1:])])
    # Both split and unsplit reads normalize the file's line terminator to LF inside a field.
    assert (
        sorted_rows(split_df)
        == sorted_rows(unsplit_df)
        == [(key, name.replace(line_end, "\n")) for key, name in data]
    )
    assert (
        split_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 40
    )


def test_malformed_record_in_large_csv_raises(spark, tmp_path, in_small_blocks):
    # Record 99 intentionally omits the name field.
    valid_rows = "".join(f'{i},"two\nlines"\n' for i in range(50))
    (tmp_path / "dim_channel.csv").write_text(
        f"channel_id,channel_name\n{valid_rows}99\n{valid_rows}"
    )
    with pytest.raises(Exception, match="FAILED_READ"):
        load_table(spark, str(tmp_path), "dim_channel").collect()


def test_loads_table_partitioned_by_schema_and_extra_columns(spark, star_of, target):
    df = star_of(line("2025-01-31", 10), line("2025-02-01", 5)).fact
    df.withColumn("batch", lit(1)).write.partitionBy("batch", "date_key").parquet(
        f"{target}/fact_sales.parquet"
    )
    assert sorted_rows(load_table(spark, target, "fact_sales")) == sorted_rows(df)


@pytest.mark.parametrize("file_format", ["csv", "json"])
@settings(max_examples=15, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.none() | st.text() | st.text('",\\\r\n \ta'), max_size=60))
@example(texts=[*EDGE_CASE_NAMES, None, "\0", "a\0b", "\r", "a\r", "\\N", "null"])
def test_round_trip_preserves_arbitrary_text(spark, tmp_path, file_format, texts):
    schema = build_schema(first=TEXT, id=BIGINT, amount=MONEY, day=DATE, last=TEXT)
    records = [
        (t, n, money(-n) if t else None, dt.date(1, 1, 1) if t else None, t)
        for n, t in enumerate(texts)
    ]
    path = str(tmp_path / uuid.uuid4().hex)
    FORMATS[file_format].write(create_lookup_table(spark, records, schema), path)
    assert (
        sorted(
            rows(FORMATS[file_format].read(spark, [path], schema)),
            key=lambda row: row[1],
        )
        == records
    )


# Synthetic, intentionally malformed CSV files.
@pytest.mark.parametrize(
    "text",
    [
        "amount,id\n1,2\n",
        "id,amount\n1\n",
        "id,amount\n1,2,3\n",
        "id,amount\nx,2\n",
        'id,amount\n1,"58,74"\n',
    ],
)
def test_malformed_csv_raises(spark, tmp_path, text):
    (tmp_path / "t.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE|unreadable number"):
        read_csv(
            spark, str(tmp_path / "t.csv"), build_schema(id=BIGINT, amount=MONEY)
        ).collect()


def test_loads_table_from_third_party_csv(spark, tmp_path):
    text = 'product_id,product_name,category,unit_cost,unit_price\r\n7,"Desk Lamp",Lighting,620.0,1199\r\n'
    (tmp_path / "dim_product.csv").write_bytes(text.encode())
    assert rows(load_table(spark, str(tmp_path), "dim_product")) == [
        (7, "Desk Lamp", "Lighting", 620, 1199)
    ]


def assert_same_star(spark, actual_path: str, expected_path: str) -> None:
    actual = load_star(spark, actual_path)
    expected = load_star(spark, expected_path)
    for name in STAR_TABLES:
        assert actual[name].dtypes == expected[name].dtypes
        assert sorted_rows(actual[name]) == sorted_rows(expected[name])


def test_export_with_corrupted_text_is_not_published(
    spark, folder_of, target, monkeypatch
):
    def write_corrupted(df, path):
        export_csv(df.replace("Kettle", "kettle"), path)

    monkeypatch.setitem(FORMATS, "csv", FORMATS["csv"]._replace(write=write_corrupted))
    with pytest.raises(DataCheckError, match="product_name"):
        exports.export_star(spark, folder_of(), target)
    assert Store(spark, target).release == 0


def test_release_is_visible_only_after_publish(spark, target):
    first_writer = Store(spark, target)
    first_writer.write("numbers", spark.range(2))
    first_writer.publish()
    snapshot_df = Store(spark, target).read("numbers")

    second_writer = Store(spark, target)
    second_writer.write("numbers", spark.range(5, 6))
    assert sorted_rows(Store(spark, target).read("numbers")) == [(0,), (1,)]
    second_writer.publish()
    assert rows(Store(spark, target).read("numbers")) == [(5,)]
    assert (
        sorted_rows(snapshot_df)
        == sorted_rows(Store(spark, target, release=1).read("numbers"))
        == [(0,), (1,)]
    )
    with pytest.raises(FileNotFoundError, match="no release 3"):
        Store(spark, target, release=3)


def test_concurrent_publish_rejects_second_writer(spark, target):
    first_writer = Store(spark, target)
    second_writer = Store(spark, target)
    first_writer.notes["by"], second_writer.notes["by"] = "first", "second"
    first_writer.publish()
    with pytest.raises(ConcurrentWriteError):
        second_writer.publish()
    assert Store(spark, target).notes == {"by": "first"}


def test_replaced_parts_are_listed_as_stale_but_not_deleted(spark, target):
    store = Store(spark, target)
    store.write(
        "numbers", partition_by_label(spark.range(4), expr("if(id < 2, 'low', 'high')"))
    )
    store.publish()
    low_parts = store.parts("numbers", ["low"])
    store.append(
        "numbers", partition_by_label(spark.range(1), lit("low")), replacing=low_parts
    )
    store.publish()
    Store(spark, target).write("numbers", spark.range(9))

    assert sorted_rows(store.read("numbers")) == [(0,), (2,), (3,)]
    assert store.stale_paths() == store.paths("numbers", low_parts)
    assert all(Path(path).exists() for path in store.stale_paths())


def test_scratch_folder_is_created_under_shared_folder(spark):
    assert create_scratch_folder(spark).startswith(get_shared_folder(spark))


def test_shared_folder_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)


@pytest.fixture
def database_url(spark) -> str:
    """Return the JDBC URL of an empty in-memory Derby database in the test JVM (no server or files)."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"
