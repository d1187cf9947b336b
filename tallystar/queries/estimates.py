"""Approximate aggregation and sampling queries."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators import sketches
from tallystar.plans.summaries import store_customer_sketches
from tallystar.queries.defaults import SEED
from tallystar.sources.scratch import create_scratch_folder
from tallystar.sources.tables import load_star, load_table


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly, year-to-date and trailing 12-month distinct customers per region from stored sketches."""
    sketch_store = store_customer_sketches(spark, folder, create_scratch_folder(spark))
    return sketches.active_customers(sketch_store.read("customer_sketches"))


def approx_line_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of sales line revenue per year and channel."""
    return sketches.estimate_line_quantiles(
        load_star(spark, folder), ["year", "channel_name"]
    )


def approx_frequent_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer-product pairs that account for at least 0.1% of all sales lines."""
    return sketches.find_frequent_purchases(
        load_table(spark, folder, "fact_sales"), one_in=1000
    )


APPROX_FREQUENT_PURCHASES_SQL = """
SELECT customer_id, product_id, count(*) AS estimated_lines FROM fact_sales
GROUP BY ALL HAVING count(*) * 1000 >= (SELECT count(*) FROM fact_sales)"""


def spot_check_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible stratified sample of 20 sales lines per month and channel."""
    return sketches.draw_stratified_sample(
        load_star(spark, folder), ["year_month", "channel_name"], size=20, seed=SEED
    )
