"""Jobs that publish model predictions along with evaluation metrics computed against actuals."""

import logging

from pyspark.sql import SparkSession

from tallystar.models.forecast import forecast_errors, revenue_forecast
from tallystar.models.repeat_purchase import (
    evaluate_predictions,
    predict_repeat_purchases,
)
from tallystar.sources.store import Store
from tallystar.sources.tables import load_star

log = logging.getLogger(__name__)


def _publish_with_metrics(store: Store, metrics_table: str) -> Store:
    store.publish()
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s: %s",
            metrics_table,
            [row.asDict() for row in store.read(metrics_table).collect()],
        )
    return store


def forecast_revenue(
    spark: SparkSession, source: str, target: str, through: str, horizon: int = 3
) -> Store:
    """Publish `revenue_forecast` per region and category for the months after `through`, and `forecast_errors`."""
    store = Store(spark, target)
    forecasts_df = revenue_forecast(
        load_star(spark, source), ["region_name", "category"], through, horizon
    )
    store.write("revenue_forecast", forecasts_df)
    store.write("forecast_errors", forecast_errors(store.read("revenue_forecast")))
    return _publish_with_metrics(store, "forecast_errors")


def score_repeat_purchases(
    spark: SparkSession, source: str, target: str, through: str, months: int = 3
) -> Store:
    """Publish `repeat_scores` (each customer's repeat purchase probability after `through`) and `repeat_quality`."""
    store = Store(spark, target)
    store.write(
        "repeat_scores",
        predict_repeat_purchases(load_star(spark, source), through, months),
    )
    store.write("repeat_quality", evaluate_predictions(store.read("repeat_scores")))
    return _publish_with_metrics(store, "repeat_quality")
