"""Queries for forecasting, prediction, clustering and anomaly detection on the sales history."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.models import anomalies, clusters
from tallystar.plans import learning
from tallystar.queries.defaults import LEARN_THROUGH, SEED
from tallystar.sources.scratch import create_scratch_folder
from tallystar.sources.tables import load_star


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return the holiday-quarter revenue forecast per region and category, with a flat baseline and actuals."""
    return learning.forecast_revenue(
        spark, folder, create_scratch_folder(spark), LEARN_THROUGH
    ).read("revenue_forecast")


def repeat_purchase_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's probability of a repeat purchase next quarter, with the actual outcome."""
    outputs = learning.score_repeat_purchases(
        spark, folder, create_scratch_folder(spark), LEARN_THROUGH
    )
    return outputs.read("repeat_scores").drop("recent_revenue")


def customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group customers into five clusters by recency, frequency and monetary value (RFM)."""
    return clusters.cluster_customers(load_star(spark, folder), clusters=5, seed=SEED)


def seasonal_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the months that deviate from trend and seasonality at company, region or product level."""
    return anomalies.detect_seasonal_anomalies(load_star(spark, folder))
