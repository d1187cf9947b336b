"""Tests for the operators that handle data skew (hot keys and very large groups), and for physical query plans."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, spark_partition_id

from tallystar import load_star
from tallystar.model import BIGINT, build_schema
from tallystar.operators import (
    calibration,
    extracts,
    joins,
    keysets,
    kpis,
    measures,
    ranking,
    view,
)
from tallystar.plans import pack
from tallystar.queries import all_queries
from tallystar.session import clone_session, using_settings
from tallystar.sources.literals import create_lookup_table
from tallystar.sources.scratch import materialize
from tests.compare import sorted_rows
from tests.plans import get_executed_plan, plans_run


@pytest.fixture
def skewed(spark):
    """Return a skewed fact DataFrame and its lookup table.

    Half of the rows have join key 0, some have a null key, and a third of the other keys have no match in the lookup.
    """
    fact_df = spark.range(40_000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 51 > 0 THEN id % 999 END AS k"
    )
    return fact_df, spark.range(666).selectExpr("id AS k", "id * 2 AS v")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, as_if_large, how):
    fact_df, lookup_df = skewed
    assert sorted_rows(
        joins.lookup_join(fact_df, lookup_df, ["k"], how)
    ) == sorted_rows(fact_df.join(lookup_df, "k", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed, as_if_large):
    with using_settings(spark, {"spark.sql.shuffle.partitions": 32}):
        partition_counts_df = (
            joins.lookup_join(*skewed, ["k"]).groupBy(spark_partition_id()).count()
        )
        assert partition_counts_df.agg(F.max("count")).first()[0] < 6_000


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_salted_join_distributes_null_keys_across_partitions(
    spark, skewed, as_if_large, how
):
    fact_df, lookup_df = skewed
    with using_settings(spark, {"spark.sql.shuffle.partitions": 32}):
        joined_df = joins.lookup_join(
            fact_df.selectExpr("id", "nullif(k, 0) AS k"), lookup_df, ["k"], how
        )
        assert (
            joined_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 6_000
        )


def test_only_tables_of_known_small_size_are_broadcast(spark):
    assert joins.fits_broadcast(spark.range(1000))
    assert not joins.fits_broadcast(spark.range(10**9))
    assert not joins.fits_broadcast(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), "k long")
    )


@pytest.mark.parametrize(
    "value", ["repeat('x', 5000)", "array(named_struct('name', repeat('x', 5000)))"]
)
def test_table_with_large_uncompressed_size_is_not_broadcast(spark, value):
    customers_df = materialize(spark.range(30_000).selectExpr("id", f"{value} AS name"))
    assert joins.fits_broadcast(customers_df.select("id")) and not joins.fits_broadcast(
        customers_df
    )
    fact_df = spark.range(10**7)
    for joined_df in (
        fact_df.join(joins.broadcast_if_small(customers_df), "id"),
        joins.lookup_join(fact_df, customers_df, ["id"]),
    ):
        assert "SortMergeJoin" in get_executed_plan(joined_df)


def test_small_aggregate_of_large_table_can_be_broadcast_once_materialized(spark):
    summary_df = spark.range(10**7).groupBy(expr("id % 3 AS id")).count()
    assert not joins.fits_broadcast(summary_df)
    assert joins.fits_broadcast(joins.materialize_unless_small(summary_df))


@pytest.mark.parametrize("limit, narrowed", [(10**7, True), (10**4, True), (0, False)])
def test_prefilter_applies_only_when_raw_or_packed_keys_fit_broadcast_limit(
    spark, limit, narrowed
):
    edge_keys_df = create_lookup_table(
        spark, [(-(2**63),), (2**63 - 1,), (None,)], build_schema(id=BIGINT)
    )
    df = spark.range(-6000, 6000).union(edge_keys_df)
    keys_df = spark.range(-5000, 5000, 3).union(edge_keys_df)
    with using_settings(spark, {joins.BROADCAST_LIMIT_CONF_KEY: limit}):
        filtered_df = keysets.prefilter_by_keys(df, keys_df, "id")
    assert sorted_rows(filtered_df) == sorted_rows(
        df.join(keys_df, "id", "left_semi") if narrowed else df
    )


@pytest.fixture
def scores(spark, as_if_large):
    """Yield (key, team, value) records and their DataFrame, with one tie spanning several range partitions."""
    rng = random.Random(3)
    records = [
        (
            key,
            rng.choice([1, 1, 1, 2, 3]),
            rng.choice([0, 0, 0, 7, rng.randint(-40, 40)]),
        )
        for key in range(600)
    ]
    with using_settings(spark, {"spark.sql.shuffle.partitions": 13}):
        yield records, create_lookup_table(
            spark, records, build_schema(key=BIGINT, team=BIGINT, value=BIGINT)
        )


@pytest.mark.parametrize("by", [[], ["team"]])
def test_ranks_across_partitions_match_brute_force_ranks(scores, by):
    records, df = scores
    expected = [
        (key, 1 + sum(v > value for _, t, v in records if t == team or not by))
        for key, team, value in records
    ]
    assert (
        sorted_rows(ranking.with_rank(df, "value", "key", "rank", by), "key", "rank")
        == expected
    )


def test_positions_across_partitions_match_local_sort(scores):
    records, df = scores
    teams = {
        team: sorted((-v, key) for key, t, v in records if t == team)
        for team in (1, 2, 3)
    }
    expected = [
        (key, teams[team].index((-value, key)), len(teams[team]))
        for key, team, value in records
    ]
    positions_df = ranking.with_position(df, ["team"], [desc("value"), "key"])
    assert sorted_rows(positions_df, "key", "position", "group_size") == expected


def test_fact_scan_pushes_down_year_filter_and_prunes_columns(spark, awkward_folder):
    totals_df = view.summarize(
        load_star(spark, awkward_folder), ["month"], ["net_revenue"], {"year": [2025]}
    )
    with using_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        [scan] = [
            node
            for node in get_executed_plan(totals_df).splitlines()
            if "fact_sales" in node
        ]
    assert "GreaterThanOrEqual(date_key,20250101)" in scan
    assert "ReadSchema: struct<date_key:bigint,net_revenue:decimal(18,2)>" in scan


@pytest.mark.parametrize(
    "operator",
    [extracts.customer_summary, extracts.category_monthly, kpis.new_vs_repeat],
)
def test_partial_aggregation_precedes_shuffle_with_broadcast_disabled(
    spark, awkward_folder, as_if_large, operator
):
    nodes = get_executed_plan(operator(load_star(spark, awkward_folder))).splitlines()
    scan_index = next(
        index
        for index, node in enumerate(nodes)
        if "FileScan" in node and "net_revenue" in node
    )
    downstream_node = next(
        node
        for node in reversed(nodes[:scan_index])
        if "Exchange" in node or "Aggregate" in node
    )
    assert "partial_sum" in downstream_node


def test_top_customers_per_group_uses_partial_window_group_limit(spark, awkward_folder):
    top_customers_df = measures.rank_customers_by_group(
        load_star(spark, awkward_folder), by=["year"]
    )
    assert re.search("WindowGroupLimit .* Partial", get_executed_plan(top_customers_df))


def test_top_n_above_window_group_limit_splits_groups_across_partitions(spark, scores):
    _, df = scores

    def build_top_n_dfs() -> list:
        return [
            ranking.top_n_with_ties(df, "value", "key", "place", ["team"], 30).select(
                "key", "place"
            ),
            ranking.top_n_per_group(df, ["team"], [desc("value"), "key"], 30, "place"),
        ]

    with using_settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": 29}):
        distributed_dfs = build_top_n_dfs()
    for distributed_df, window_df in zip(distributed_dfs, build_top_n_dfs()):
        assert "_slice" in get_executed_plan(
            distributed_df
        ) and "_slice" not in get_executed_plan(window_df)
        assert sorted_rows(distributed_df) == sorted_rows(window_df)


def test_refresh_pack_scans_fact_table_in_three_actions(spark, awkward_folder, target):
    with using_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}), plans_run(
        spark
    ) as plans:
        pack.refresh_pack(spark, awkward_folder, target, "2025-11")
    assert sum("fact_sales.parquet" in plan for plan in plans) == 3


def test_cloned_session_inherits_config_and_isolates_overrides(spark):
    with using_settings(spark, {joins.BROADCAST_LIMIT_CONF_KEY: 5}):
        session = clone_session(spark, {"spark.sql.shuffle.partitions": 99})
    assert session.conf.get(joins.BROADCAST_LIMIT_CONF_KEY) == "5"
    assert [s.conf.get("spark.sql.shuffle.partitions") for s in (session, spark)] == [
        "99",
        "4",
    ]


def test_calibration_keeps_aqe_enabled_in_shared_session(
    spark, awkward_folder, monkeypatch
):
    observed_aqe_settings = set()
    fit_markets = calibration._fit_markets

    def fit_markets_spy(cells):
        observed_aqe_settings.add(spark.conf.get("spark.sql.adaptive.enabled"))
        return fit_markets(cells)

    monkeypatch.setattr(calibration, "_fit_markets", fit_markets_spy)
    assert all_queries()["mix_calibration"](spark, awkward_folder).sparkSession is spark
    assert observed_aqe_settings == {"true"}
