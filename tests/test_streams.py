"""Streaming tests for corrections, late data and duplicate deliveries, in any order and across restarts."""

import datetime as dt
import os
import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallystar import Store
from tallystar.streaming import feed, journal, sales
from tallystar.streaming.runner import Inbox
from tests.builders import feed_entry, line, write_table
from tests.compare import sorted_rows
from tests.stops import stop_at_release


@pytest.fixture
def inbox(tmp_path) -> Inbox:
    return Inbox(str(tmp_path / "inbox"), files_per_batch=1)


def write_batches(
    inbox: Inbox, table_name: str, *batches: list, days_apart: float = 0.01
) -> None:
    """Write one file per batch to the inbox, offsetting each modification time by `days_apart` from the last."""
    for batch in batches:
        file_index = len(list(Path(inbox.folder).glob("*")))
        path = Path(inbox.folder) / f"{file_index}.parquet"
        write_table(path, table_name, batch)
        os.utime(path, (0, 1_700_000_000 + file_index * days_apart * 86_400))


FIRST_ENTRY = feed_entry(1, "2026-01-31T23:59:59", 7, "2026-01-05")
CORRECTION_ENTRY = feed_entry(2, "2026-02-01", 7, "2025-12-30", quantity=3)
OTHER_ENTRY = feed_entry(3, "2026-02-01", 8, "2026-02-02", quantity=-1)
INVALID_ENTRY = feed_entry(4, "2026-02-01", 7, None)
FEED_BATCHES = [
    [FIRST_ENTRY, FIRST_ENTRY],
    [CORRECTION_ENTRY, INVALID_ENTRY],
    [FIRST_ENTRY, OTHER_ENTRY, INVALID_ENTRY],
]
LINE_BATCHES = [
    [line("2025-02-05", 100), line("2025-03-05", 50)],
    [line("2025-03-06", 60, customer_id=2), line("2025-02-30", 999)],
    [line("2025-01-05", 10)],
]

# Output table -> (start function, input table, columns to compare, expected final rows).
STREAMS = {
    "ledger": (
        feed.ingest_feed,
        "sales_feed",
        ("entry_id", "net_revenue"),
        [(1, 10), (2, 30), (3, -10)],
    ),
    "monthly_kpis": (
        feed.track_monthly_kpis,
        "sales_feed",
        (),
        [("2025-12", 1, 30, 18), ("2026-02", 1, -10, -6)],
    ),
    "delivery_monitor": (
        lambda spark, inbox, _, target: feed.monitor_deliveries(spark, inbox, target),
        "sales_feed",
        (),
        [
            (dt.date(2026, 1, 31), 3, 1, 0, 0, 0, 26),
            (dt.date(2026, 2, 1), 4, 3, 1, 1, 1, 33),
        ],
    ),
    "revenue_alerts": (
        sales.track_revenue_alerts,
        "fact_sales",
        (),
        [("North", "2025-02", 100, 10, 900.0)],
    ),
    "new_vs_repeat": (
        sales.track_new_vs_repeat,
        "fact_sales",
        (),
        [
            ("2025-01", "New", 1, 10, 1),
            ("2025-02", "Repeat", 1, 100, 1),
            ("2025-03", "New", 1, 60, 1),
            ("2025-03", "Repeat", 1, 50, 1),
        ],
    ),
}


@pytest.mark.parametrize("result", STREAMS)
@pytest.mark.parametrize("order, after_publishing", [(1, False), (-1, True)])
def test_result_is_independent_of_arrival_order_and_restarts(
    spark, folder_of, inbox, target, monkeypatch, result, order, after_publishing
):
    monkeypatch.setattr(journal, "MERGE_EVERY", 2)
    start_stream, input_table, columns, expected = STREAMS[result]
    write_batches(
        inbox,
        input_table,
        *(FEED_BATCHES if input_table == "sales_feed" else LINE_BATCHES)[::order],
    )
    source = folder_of()
    with stop_at_release(2, after_publishing), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        start_stream(spark, inbox, source, target).awaitTermination()
    start_stream(spark, inbox, source, target).awaitTermination()

    store = Store(spark, target)
    assert store.release == 3
    assert sorted_rows(store.read(result), *columns) == expected
    if result == "ledger":
        assert sorted_rows(store.read("rejected_entries"), "entry_id", "reason") == [
            (4, "missing_field")
        ]


def test_alert_is_retracted_when_later_data_invalidates_it(
    spark, folder_of, inbox, target
):
    alerts_per_batch = []
    for batch in LINE_BATCHES[:2]:
        write_batches(inbox, "fact_sales", batch)
        sales.track_revenue_alerts(spark, inbox, folder_of(), target).awaitTermination()
        alerts_per_batch.append(
            sorted_rows(Store(spark, target).read("revenue_alerts"), "year_month")
        )
    assert alerts_per_batch == [[("2025-03",)], []]


def test_file_with_old_modification_time_is_processed(spark, folder_of, inbox, target):
    for batch in ([], [FIRST_ENTRY], [OTHER_ENTRY]):
        write_batches(inbox, "sales_feed", batch, days_apart=-400)
        feed.track_monthly_kpis(spark, inbox, folder_of(), target).awaitTermination()
    assert sorted_rows(Store(spark, target).read("monthly_kpis"), "year_month") == [
        ("2026-01",),
        ("2026-02",),
    ]


def test_journal_compaction_preserves_rows(spark, target, monkeypatch):
    monkeypatch.setattr(journal, "MERGE_EVERY", 2)
    store = Store(spark, target)
    id_journal = journal.Journal(store, "seen", "id")
    for start in range(5):
        added_df = id_journal.add(id_journal.unseen(spark.range(start, start + 2)))
    assert sorted_rows(added_df) == [(5,)]
    assert sorted_rows(store.read("seen")) == [(i,) for i in range(6)]
    assert len(store.parts("seen")) == 2


@pytest.mark.parametrize("lost", ["_stream", "00000002.json"])
def test_stream_fails_when_restored_output_and_checkpoint_are_out_of_sync(
    spark, inbox, tmp_path, target, lost
):
    write_batches(inbox, "sales_feed", [FIRST_ENTRY], [OTHER_ENTRY])
    feed.monitor_deliveries(spark, inbox, target).awaitTermination()
    restored_path = shutil.copytree(
        target, tmp_path / "restored", ignore=shutil.ignore_patterns(lost)
    )
    write_batches(inbox, "sales_feed", [CORRECTION_ENTRY])
    with pytest.raises(StreamingQueryException, match="CheckpointError"):
        feed.monitor_deliveries(spark, inbox, str(restored_path)).awaitTermination()


@pytest.mark.parametrize("max_blocks", [10_000, 50])
def test_key_ranges_exclude_largest_gaps(spark, monkeypatch, max_blocks):
    monkeypatch.setattr(journal, "MAX_BLOCKS", max_blocks)
    monkeypatch.setattr(journal, "MAX_RANGES", 3)
    keys_df = spark.range(10**9, 10**9 + 1000, 3).union(
        spark.sql(f"VALUES ({-(2**63)}L), (7L), (NULL)")
    )
    assert journal.compute_key_ranges(keys_df, "id") == [
        (-(2**63), -(2**63)),
        (7, 7),
        (10**9, 10**9 + 999),
    ]
    assert journal.compute_key_ranges(keys_df.limit(0), "id") == []


def test_late_earlier_sale_reclassifies_entire_multi_batch_month_as_repeat(
    spark, folder_of, inbox, target
):
    daily_sales = [
        ("2025-02-05", 100),
        ("2025-02-06", 10),
        ("2025-01-05", 1),
        ("2025-02-07", 1000),
    ]
    write_batches(inbox, "fact_sales", *[[line(*sale)] for sale in daily_sales])
    sales.track_new_vs_repeat(spark, inbox, folder_of(), target).awaitTermination()
    result_df = Store(spark, target).read("new_vs_repeat")
    assert sorted_rows(result_df) == [
        ("2025-01", "New", 1, 1, 1),
        ("2025-02", "Repeat", 3, 1110, 1),
    ]
