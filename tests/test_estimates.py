"""Test sketches and stratified sampling against exact counts."""

import pytest

from tallystar import load_star
from tallystar.operators import sketches
from tallystar.queries import estimates
from tallystar.queries.sql_parts import DATED_LINES
from tests.compare import connect, sorted_rows

CHANNEL_LINES = f"(SELECT * FROM {DATED_LINES} JOIN dim_channel USING (channel_id))"


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_dir, awkward_folder) -> str:
    return awkward_folder if request.param == "awkward" else str(data_dir / "sf0.1")


def test_approx_active_customers_are_close_to_exact_counts(spark, folder):
    exact_counts = connect(folder).sql(f"""WITH buyers AS (
                SELECT DISTINCT region_name, year_month, year, year * 12 + month AS place, customer_id
                FROM {DATED_LINES} JOIN dim_region USING (region_id))
            SELECT m.region_name, m.year_month, count(DISTINCT customer_id) FILTER (b.place = m.place),
                   count(DISTINCT customer_id) FILTER (b.year = m.year), count(DISTINCT customer_id)
            FROM (SELECT DISTINCT * EXCLUDE (customer_id) FROM buyers) m
                 JOIN buyers b ON b.region_name = m.region_name AND m.place - b.place BETWEEN 0 AND 11
            GROUP BY ALL ORDER BY 1, 2""")
    approx_counts = sorted_rows(estimates.approx_active_customers(spark, folder))
    for approx_row, exact_row in zip(
        approx_counts, exact_counts.fetchall(), strict=True
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=3)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    conn = connect(folder, result=estimates.approx_line_quantiles(spark, folder))
    for percentile in (50, 90, 99):
        violations = conn.sql(
            f"""SELECT year, channel_name FROM {CHANNEL_LINES} FULL JOIN result USING (year, channel_name) GROUP BY ALL
                HAVING (count(net_revenue) = max(transactions) AND bool_or(net_revenue = p{percentile})
                        AND bool_and(p50 <= p90 AND p90 <= p99)
                        AND count_if(net_revenue < p{percentile}) <= ({percentile} / 100 + 0.002) * count(*) + 1
                        AND count_if(net_revenue <= p{percentile}) >= ({percentile} / 100 - 0.002) * count(*) - 1)
                       IS NOT TRUE"""
        )
        assert violations.fetchall() == []


def test_finds_frequent_pair_at_threshold_among_rare_pairs(spark):
    purchases_df = spark.range(0, 100_000, numPartitions=16).selectExpr(
        "CASE WHEN id % 1000 = 0 THEN -1 WHEN id % 1000 = 1 AND id > 1 THEN -2 ELSE id END AS customer_id",
        "7L AS product_id",
    )
    assert sorted_rows(sketches.find_frequent_purchases(purchases_df)) == [(-1, 7, 100)]


def test_stratified_sample_covers_every_stratum_uniformly(spark, folder):
    conn = connect(folder, picks=estimates.spot_check_sample(spark, folder))
    conn.sql(f"""SELECT *, count(*) OVER stratum AS lines,
                   (row_number() OVER (stratum ORDER BY transaction_id) - 0.5) / lines AS place
            FROM {CHANNEL_LINES} FULL JOIN picks USING (year_month, channel_name, transaction_id, net_revenue)
            WINDOW stratum AS (PARTITION BY year_month, channel_name)""").create(
        "placed"
    )
    violations = conn.sql(
        """SELECT year_month, channel_name, lines FROM placed GROUP BY ALL
           HAVING (list(pick_no ORDER BY transaction_id) FILTER (pick_no > 0) = range(1, least(lines, 20) + 1)
                   AND bool_and(stratum_lines = lines) AND abs(sum(sample_weight) - lines) < 1e-6) IS NOT TRUE"""
    )
    assert violations.fetchall() == []
    [(sample_size, mean_relative_rank)] = conn.sql(
        "SELECT count(*), avg(place) FROM placed WHERE pick_no > 0"
    ).fetchall()
    assert abs(mean_relative_rank - 0.5) <= 2 / sample_size**0.5


def test_stratified_sample_depends_on_seed_but_not_row_order(spark, awkward_folder):
    star = load_star(spark, awkward_folder)
    shuffled_star = star.replace(fact_sales=star.fact.repartition(5, "customer_id"))
    baseline_sample, shuffled_sample, reseeded_sample = (
        sorted_rows(sketches.draw_stratified_sample(input_star, ["year"], 20, seed))
        for input_star, seed in ((star, 1), (shuffled_star, 1), (star, 2))
    )
    assert baseline_sample == shuffled_sample != reseeded_sample
