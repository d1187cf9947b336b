"""Tests for the ML models: accuracy on holdout months, no leakage of future data, and deterministic results."""

import numpy as np
import pytest

from tallystar import load_star
from tallystar.models.anomalies import expected_revenue, detect_seasonal_anomalies
from tallystar.models.clusters import cluster_customers
from tallystar.models.forecast import revenue_forecast
from tallystar.models.repeat_purchase import predict_repeat_purchases
from tallystar.operators import kpis
from tallystar.plans import learning
from tallystar.queries.sql_parts import CATEGORIES, DATED_LINES, cents
from tests.builders import line, money
from tests.compare import assert_matches_sql, rows, sorted_rows

SERIES_KEYS = ["region_name", "category"]
MONTHS = [(year, month) for year in (2023, 2024, 2025) for month in range(1, 13)]


def holiday_factor(month: int) -> float:
    return {11: 1.5, 12: 2}.get(month, 1)


def drop_last_quarter(star):
    """Drop sales after September 2025 and repartition the rest to change the row order."""
    return star.replace(
        fact_sales=star.fact.where("date_key <= 20250930").repartition(5, "product_id")
    )


def test_forecast_beats_baseline_on_holdout_quarter(spark, data_dir, target):
    store = learning.forecast_revenue(spark, str(data_dir / "sf0.1"), target, "2025-09")
    forecast_pdf = store.read("revenue_forecast").toPandas()
    actual = forecast_pdf.actual_revenue.astype(float)
    errors = {
        method: (forecast_pdf[f"{method}_revenue"] - actual).abs().sum()
        for method in ("forecast", "baseline")
    }
    assert forecast_pdf.forecast_revenue.sum() == pytest.approx(actual.sum(), rel=0.1)
    assert errors["forecast"] <= 0.5 * errors["baseline"]
    assert dict(
        rows(store.read("forecast_errors"), "method", "absolute_error")
    ) == pytest.approx(errors)


def test_forecast_covers_every_series_and_is_finite_on_edge_case_data(
    spark, awkward_folder
):
    forecast_df = revenue_forecast(
        load_star(spark, awkward_folder), SERIES_KEYS, "2025-09"
    )
    assert np.isfinite(forecast_df.toPandas().forecast_revenue).all()
    expected_sql = f"""
        WITH lines AS (FROM {DATED_LINES} JOIN dim_region USING (region_id) JOIN {CATEGORIES} USING (product_id))
        SELECT region_name, category, year_month, baseline_revenue,
               {cents("coalesce(sum(net_revenue), 0)")} AS actual_revenue
        FROM (SELECT region_name, category, sum(net_revenue) / 9 AS baseline_revenue,
                     unnest(['2025-10', '2025-11', '2025-12']) AS year_month
              FROM lines WHERE year_month BETWEEN '2025-01' AND '2025-09' GROUP BY 1, 2)
             LEFT JOIN lines USING (region_name, category, year_month) GROUP BY ALL"""
    assert_matches_sql(
        forecast_df.drop("forecast_revenue"), expected_sql, awkward_folder
    )


def test_forecast_learns_series_specific_seasonality(star_of):
    flat_sales = [line(f"{year}-{month:02d}-05", 1000) for year, month in MONTHS]
    seasonal_sales = [
        line(f"{year}-{month:02d}-05", 300 if month == 12 else 100, region_id=2)
        for year, month in MONTHS
    ]
    forecast_df = revenue_forecast(
        star_of(*flat_sales, *seasonal_sales), ["region_name"], "2025-09"
    )
    predicted = [
        row[-1]
        for row in sorted_rows(
            forecast_df, "region_name", "year_month", "forecast_revenue"
        )
    ]
    assert predicted == pytest.approx([1000, 1000, 1000, 100, 100, 300], rel=0.2)


def test_future_sales_do_not_leak_into_forecasts_or_repeat_scores(spark, data_dir):
    star = load_star(spark, str(data_dir / "sf0.001"))
    forecasts, scores = [], []
    for input_star in (star, drop_last_quarter(star)):
        forecasts.append(
            sorted_rows(
                revenue_forecast(input_star, SERIES_KEYS, "2025-09").drop(
                    "actual_revenue"
                )
            )
        )
        scores.append(
            sorted_rows(
                predict_repeat_purchases(input_star, "2025-09").drop("bought_again")
            )
        )
    assert forecasts[0] == forecasts[1] and scores[0] == scores[1]


def test_repeat_purchase_model_is_accurate_on_holdout_quarter(spark, data_dir, target):
    store = learning.score_repeat_purchases(
        spark, str(data_dir / "sf0.01"), target, "2025-09"
    )
    scores_pdf = store.read("repeat_scores").toPandas()
    probabilities = scores_pdf.repeat_probability.to_numpy()
    labels = scores_pdf.bought_again.to_numpy()
    auc = (np.sign(probabilities[labels, None] - probabilities[~labels]).mean() + 1) / 2
    mse = ((probabilities - labels) ** 2).mean()
    assert auc >= 0.9 and mse < labels.var()
    metrics_df = store.read("repeat_quality")
    [reported] = rows(
        metrics_df, "area_under_roc", "mean_squared_error", "constant_squared_error"
    )
    assert reported == pytest.approx((auc, mse, labels.var()))


def test_every_prior_buyer_is_scored_on_edge_case_data(spark, awkward_folder):
    scores_df = predict_repeat_purchases(load_star(spark, awkward_folder), "2025-09")
    expected_sql = f"""
        SELECT customer_id, count(*) FILTER (year_month <= '2025-09') AS prior_lines,
               max(full_date) FILTER (year_month <= '2025-09') AS last_purchase,
               bool_or(year = 2025 AND quarter = 4) AS bought_again
        FROM {DATED_LINES} GROUP BY 1 HAVING prior_lines > 0"""
    valid_df = scores_df.where("repeat_probability BETWEEN 0 AND 1")
    assert_matches_sql(
        valid_df.drop("repeat_probability", "recent_revenue"),
        expected_sql,
        awkward_folder,
    )


def test_repeat_probability_defaults_to_half_without_training_data(star_of):
    assert rows(
        predict_repeat_purchases(star_of(line("2025-09-30", 5)), "2025-09"),
        "repeat_probability",
    ) == [(0.5,)]


def validated_centroid_distances(clustered_df) -> np.ndarray:
    """Validate cluster ordering and assignments, then return each customer's squared distance to its centroid."""
    clustered_pdf = clustered_df.toPandas().astype({"total_revenue": float})
    features = np.log1p(
        clustered_pdf[["recency_days", "transactions", "total_revenue"]].clip(lower=0)
    )
    features = features.loc[:, features.nunique() > 1]
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(clustered_pdf.cluster_no).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (
        clustered_pdf.groupby("cluster_no").total_revenue.mean().is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) + 1 == clustered_pdf.cluster_no).mean() >= 0.95
    return distances[clustered_pdf.index, clustered_pdf.cluster_no - 1]


def test_clusters_are_compact_ordered_and_deterministic(spark, data_dir):
    star = load_star(spark, str(data_dir / "sf0.01"))
    clustered_df = cluster_customers(star)
    assert validated_centroid_distances(clustered_df).mean() <= 0.35 * 3
    repartitioned_star = star.replace(fact_sales=star.fact.repartition(5, "product_id"))
    assert sorted_rows(cluster_customers(repartitioned_star)) == sorted_rows(
        clustered_df
    )


def test_every_buyer_is_clustered_on_edge_case_data(spark, awkward_folder):
    expected_sql = f"""
        SELECT customer_id, (max(max(full_date)) OVER () - max(full_date))::INT AS recency_days,
               count(*) AS transactions, {cents("sum(net_revenue)")} AS total_revenue
        FROM {DATED_LINES} GROUP BY 1"""
    clustered_df = cluster_customers(load_star(spark, awkward_folder)).where(
        "cluster_no BETWEEN 1 AND 5"
    )
    assert_matches_sql(clustered_df.drop("cluster_no"), expected_sql, awkward_folder)


def clusters_by_spend(star_of, amounts):
    return cluster_customers(
        star_of(
            *[
                line("2025-01-05", amount, customer_id=n)
                for n, amount in enumerate(amounts)
            ]
        )
    )


def test_identical_customers_form_one_cluster(star_of):
    assert rows(clusters_by_spend(star_of, [5, 5, 5]), "cluster_no") == [(1,)] * 3


@pytest.mark.parametrize("alike", [120, 150])
@pytest.mark.parametrize(
    "usual, outliers",
    [(1000, [10**12]), (10**9, [10**15, 1_010_000_000, 1_000_010_000])],
)
def test_clustering_converges_with_extreme_outliers(star_of, usual, outliers, alike):
    validated_centroid_distances(
        clusters_by_spend(
            star_of, [*outliers, *(usual + n / 100 for n in range(alike))]
        )
    )


def test_only_injected_anomalies_are_flagged_despite_trend_and_seasonality(star_of):
    def order_count(region_id: int, year: int, month: int) -> int:
        regional_seasonality = 3 if (region_id, month) == (2, 7) else 1
        anomaly_factor = {(2, 2024, 4): 4, (2, 2025, 11): 0.1}.get(
            (region_id, year, month), 1
        )
        return round(
            {1: 900, 2: 60}[region_id]
            * 1.2 ** (year - 2023)
            * holiday_factor(month)
            * regional_seasonality
            * anomaly_factor
        )

    star = star_of(
        *[
            line(f"{year}-{month:02d}-05", 10, region_id=key, product_id=key)
            for year, month in MONTHS
            for key in (1, 2)
            for _ in range(order_count(key, year, month))
        ]
    )
    assert ("2024-12",) in rows(kpis.revenue_anomalies(star), "year_month")
    assert sorted_rows(
        detect_seasonal_anomalies(star), "label", "year_month", "direction"
    ) == [
        ("Lamp", "2024-04", "above"),
        ("Lamp", "2025-11", "below"),
        ("South", "2024-04", "above"),
        ("South", "2025-11", "below"),
    ]


def test_month_without_sales_is_flagged_but_holiday_peaks_are_not(spark, data_dir):
    anomalies_df = detect_seasonal_anomalies(load_star(spark, str(data_dir / "sf0.01")))
    assert rows(
        anomalies_df.where("dimension = 'company'"), "year_month", "net_revenue"
    ) == [("2023-03", 0)]
    assert set(rows(anomalies_df.where("year_month = '2023-03'"), "company_wide")) == {
        (True,)
    }


def test_low_volume_series_are_all_scored_and_only_the_spike_is_flagged(star_of):
    rng = np.random.default_rng(1)

    def order_count(product_id: int, year: int, month: int) -> int:
        if product_id == 1:
            return 500 if (year, month) == (2024, 5) else 2
        return (
            round(3000 * holiday_factor(month))
            if product_id == 0
            else rng.poisson(1.5 * holiday_factor(month))
        )

    products = [
        (key, f"Item {key}", "Kitchen", money(4), money(10)) for key in range(30)
    ]
    sales = [
        (f"{y}-{m:02d}-05", key, order_count(key, y, m))
        for y, m in MONTHS
        for key, *_ in products
    ]
    bulk_rows = [
        line(day, 10 * count, product_id=0) for day, key, count in sales if key == 0
    ]
    unit_rows = [
        line(day, 10, product_id=key)
        for day, key, count in sales
        if key
        for _ in range(count)
    ]
    monthly_pdf = (
        expected_revenue(star_of(*bulk_rows, *unit_rows, dim_product=products))
        .where("dimension = 'product'")
        .toPandas()
    )
    assert monthly_pdf.member.nunique() == 30 and monthly_pdf.score.notna().all()
    anomalies_pdf = monthly_pdf[monthly_pdf.score.abs() >= 4]
    assert anomalies_pdf[["label", "year_month", "company_wide"]].values.tolist() == [
        ["Item 1", "2024-05", False]
    ]


def test_expected_revenue_covers_all_sales_on_edge_case_data(spark, awkward_folder):
    monthly_df = expected_revenue(load_star(spark, awkward_folder)).where(
        "dimension = 'region' AND net_revenue <> 0"
    )
    expected_sql = f"""SELECT region_name AS member, year_month, {cents("sum(net_revenue)")} AS net_revenue
                FROM {DATED_LINES} JOIN dim_region USING (region_id) GROUP BY ALL HAVING sum(net_revenue) <> 0"""
    finite_df = monthly_df.where("abs(expected_revenue) < double('inf')")
    assert_matches_sql(
        finite_df.select("member", "year_month", "net_revenue"),
        expected_sql,
        awkward_folder,
    )
