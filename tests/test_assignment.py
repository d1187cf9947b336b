"""Test random draws, weighted assignment and fact row generation from the planned mix."""

import math

import numpy as np
import pytest

from tallystar.errors import DataCheckError
from tallystar.model import SCHEMAS
from tallystar.operators import assignment, checks, pricing
from tallystar.operators.mix import RANDOM_DRAW_COLUMNS
from tallystar.operators.rules import standard_channel_rules
from tallystar.queries import mix
from tallystar.sources.literals import create_lookup_table
from tallystar.sources.tables import load_star
from tests.builders import feed_entry
from tests.compare import connect, rows, sorted_rows


def test_draws_depend_only_on_seed_name_and_key(spark):
    def collect_draws(keys_df, seed=42, names=RANDOM_DRAW_COLUMNS):
        return sorted_rows(
            assignment.with_random_draws(keys_df, "id", names, seed), "id", "r_qty"
        )

    all_draws = collect_draws(spark.range(100))
    assert (
        collect_draws(spark.range(50, 100).repartition(7), names=["r_qty"])
        == all_draws[50:]
    )
    assert not set(collect_draws(spark.range(100), seed=43)) & set(all_draws)


def test_draws_are_uniform_and_independent_for_consecutive_ids(spark):
    num_rows = 50_000
    draws = assignment.with_random_draws(
        spark.range(num_rows), "id", RANDOM_DRAW_COLUMNS, 42
    ).toPandas()
    for column in RANDOM_DRAW_COLUMNS:
        bin_counts, _ = np.histogram(draws[column], bins=10, range=(0, 2**32))
        assert bin_counts.sum() == num_rows and np.abs(
            bin_counts - num_rows / 10
        ).max() <= 2 * math.sqrt(num_rows)
    assert np.abs(draws.corr().to_numpy() - np.eye(9)).max() <= 6 / math.sqrt(num_rows)


def test_buckets_include_lower_bound_and_skip_zero_weights(spark):
    weights_df = create_lookup_table(
        spark,
        [(3, 3), (1, 1), (2, 0), (1, 1), (4, -5), (None, 9)],
        SCHEMAS["product_weights"],
    )
    assigned_df = assignment.weighted_assign(
        spark.range(-1, 6),
        assignment.build_weight_buckets(weights_df, ["product_id"]),
        "id",
    )
    assert [
        product_id for _, product_id in sorted_rows(assigned_df, "id", "product_id")
    ] == [3, 1, 1, 3, 3, 3, 1]


def test_duplicate_channel_rules_raise_instead_of_duplicating_rows(spark):
    rules_df = standard_channel_rules(spark)
    online_df = spark.range(1).selectExpr("id", "'Online' AS channel_name")
    with pytest.raises(Exception, match="two rules have the same channel_name"):
        assignment.assign_ranges(
            online_df, rules_df.union(rules_df), "channel_name", {"day": "id"}
        ).collect()


# Expected probability of each month, region, channel and product, using only weights that can yield a complete fact row.
PLANNED_PROBABILITIES_SQL = """
WITH regions AS (FROM region_weights SEMI JOIN dim_customer USING (region_id) WHERE weight > 0),
channels AS (FROM channel_weights SEMI JOIN dim_channel USING (channel_id) WHERE weight > 0),
months AS (
    SELECT year, month, weight / sum(weight) OVER () AS chance
    FROM month_weights SEMI JOIN regions USING (year) SEMI JOIN channels USING (year)
    WHERE weight > 0 AND month BETWEEN 1 AND 12),
years AS (SELECT year, sum(chance) AS chance FROM months GROUP BY year)
SELECT kind, member, sum(chance) AS chance FROM (
    SELECT 'month' AS kind, year * 100 + month AS member, chance FROM months
    UNION ALL SELECT 'region', region_id, chance * weight / sum(weight) OVER (PARTITION BY year)
              FROM regions JOIN years USING (year)
    UNION ALL SELECT 'channel', channel_id, chance * weight / sum(weight) OVER (PARTITION BY year)
              FROM channels JOIN years USING (year)
    UNION ALL SELECT 'product', product_id, weight / sum(weight) OVER ()
              FROM product_weights SEMI JOIN dim_product USING (product_id) WHERE weight > 0
    UNION ALL SELECT 'day', unnest(range(1, 29)), 1 / 28)
GROUP BY ALL"""


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_generated_fact_rows_follow_planned_mix_and_rules(
    spark, data_dir, awkward_folder, tables
):
    folder = awkward_folder if tables == "awkward" else str(data_dir / "sf0.01")
    fact_df = mix.build_fact(spark, folder)
    star = load_star(spark, folder).replace(fact_sales=fact_df)
    assert rows(checks.check_channel_rules(star, standard_channel_rules(spark))) == []
    assert rows(pricing.find_amount_mismatches(fact_df)) == []

    conn = connect(folder, built=fact_df)
    expected_keys = conn.sql(
        "SELECT DISTINCT transaction_id FROM sales_feed WHERE transaction_id IS NOT NULL ORDER BY 1"
    )
    valid_keys = conn.sql(
        """SELECT transaction_id FROM built JOIN dim_customer USING (customer_id, region_id)
           JOIN dim_product USING (product_id, unit_price, unit_cost) WHERE gross_revenue = quantity * unit_price
           ORDER BY 1"""
    )
    assert valid_keys.fetchall() == expected_keys.fetchall()
    deviations = conn.sql(
        f"""WITH counts AS (
                SELECT *, count(*) AS lines
                FROM (SELECT unnest(['month', 'region', 'channel', 'product', 'day']) AS kind,
                             unnest([date_key // 100, region_id, channel_id, product_id, date_key % 100]) AS member
                      FROM built) GROUP BY ALL)
            SELECT *, chance * (SELECT count(*) FROM built) AS expected
            FROM counts FULL JOIN ({PLANNED_PROBABILITIES_SQL}) USING (kind, member)
            WHERE chance IS NULL OR abs(coalesce(lines, 0) - expected) > 6 * sqrt(expected * (1 - chance)) + 6"""
    )
    assert deviations.fetchall() == []


def test_generated_fact_row_is_independent_of_other_keys(spark, folder_of):
    weight_tables = {
        "month_weights": [(2025, 1, 1), (2025, 2, 1)],
        "region_weights": [(2025, 1, 1)],
        "channel_weights": [(2025, 1, 1), (2025, 3, 1)],
        "product_weights": [(1, 1), (2, 1)],
    }
    feed = [feed_entry(key, "2026-01-01", key, None) for key in range(40)]
    all_rows = sorted_rows(
        mix.build_fact(spark, folder_of(sales_feed=feed, **weight_tables))
    )
    assert (
        sorted_rows(
            mix.build_fact(spark, folder_of(sales_feed=feed[:19:-1], **weight_tables))
        )
        == all_rows[20:]
    )


def test_build_fact_returns_empty_table_without_usable_weights(spark, folder_of):
    assert (
        sorted_rows(
            mix.build_fact(
                spark, folder_of(sales_feed=[feed_entry(1, "2026-01-01", 1, None)])
            )
        )
        == []
    )


def test_build_fact_raises_on_duplicate_output_keys(spark, folder_of):
    folder = folder_of(
        sales_feed=[feed_entry(1, "2026-01-01", 1, None)],
        dim_channel=[(1, "Online"), (1, "Retail")],
        product_weights=[(1, 1)],
        **dict.fromkeys(
            ["month_weights", "region_weights", "channel_weights"], [(2025, 1, 1)]
        ),
    )
    with pytest.raises(DataCheckError, match="exactly one line"):
        mix.build_fact(spark, folder)
