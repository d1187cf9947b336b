"""Calibration of detailed cells to the planned mix by iterative proportional fitting (Deming and Stephan, 1940).

A cell is a year, month, region, channel and product with sales. Its fitted count is its actual count times a factor
for its *market* (year, month, region and channel) times a factor for its product. Product factors are derived from
the market factors, so only the small market factor table is carried between sweeps, and each sweep scans the cells
once without shuffling them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from tallystar.model import Star
from tallystar.operators.assignment import sum_weights_by_key
from tallystar.operators.joins import broadcast_if_small, fits_broadcast, lookup_join
from tallystar.operators.mix import WEIGHT_TABLE_SPECS, PlannedMix
from tallystar.operators.series import over
from tallystar.operators.view import summarize
from tallystar.session import clone_session, get_shuffle_partitions
from tallystar.sources.scratch import checkpoint, materialize

MARKET = ("year", "month", "region_id", "channel_id")
MARKET_STEPS = {
    "month": "month_weight",
    "region_id": "region_weight",
    "channel_id": "channel_weight",
}
SWEEPS_PER_CHECKPOINT = 3
MIN_CELLS_PER_TASK = 10_000


def mix_calibration(star: Star, mix: PlannedMix, sweeps: int = 10) -> DataFrame:
    """Return each cell's `line_count` and its `fitted_lines` after `sweeps` iterations over all four weight tables.

    A sweep scales months, regions, channels and products in turn, independently for each year. Only cells with four
    positive weights are included, and each year's fitted lines sum to its actual lines.
    """
    if sweeps < 1:
        raise ValueError("calibration needs at least one sweep")
    weighted_cells = materialize(_build_weighted_cells(star, mix))
    market_factors = _fit_market_factors(weighted_cells, sweeps)

    # Fitting targets the raw weights and is independent of a year's scale, so rescale to yearly line counts here.
    products = weighted_cells.groupBy("year", "product_id", "product_weight").agg(
        F.sum("line_count").alias("lines")
    )
    scales = products.groupBy("year").agg(
        expr("sum(lines) / sum(product_weight) AS lines_per_weight")
    )
    fitted_cells = lookup_join(
        _fit_products(weighted_cells, broadcast_if_small(market_factors)),
        scales,
        ["year"],
        spread_by="product_id",
    )
    return fitted_cells.selectExpr(
        *MARKET, "product_id", "line_count", "fitted * lines_per_weight AS fitted_lines"
    )


def _fit_market_factors(weighted_cells: DataFrame, sweeps: int) -> DataFrame:
    """Run all sweeps over the materialized cells and return the market factors.

    The sweeps run in a session with adaptive query execution (AQE) disabled, where a checkpoint preserves its
    partitioning, so no sweep has to shuffle the cells.
    """
    spark = weighted_cells.sparkSession
    num_partitions = min(
        get_shuffle_partitions(spark), 1 + weighted_cells.count() // MIN_CELLS_PER_TASK
    )
    session = clone_session(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": num_partitions,
        },
    )
    cells = checkpoint(
        materialize(weighted_cells, session).repartition("year", "product_id")
    )
    market_factors = materialize(
        _fit_markets(
            cells.selectExpr("*", "1D AS factor", "double(line_count) AS fitted")
        )
    )
    # Every sweep produces the same set of markets, so check the broadcast size only once.
    maybe_broadcast = broadcast if fits_broadcast(market_factors) else lambda df: df
    for sweep in range(1, sweeps):
        market_factors = _fit_markets(
            _fit_products(cells, maybe_broadcast(market_factors))
        )
        if sweep % SWEEPS_PER_CHECKPOINT == 0:
            market_factors = checkpoint(market_factors)
    return materialize(market_factors, spark)


def _build_weighted_cells(star: Star, mix: PlannedMix) -> DataFrame:
    cells = summarize(
        star, [*MARKET, "product_id"], ["transactions"]
    ).withColumnRenamed("transactions", "line_count")
    for kind, spec in WEIGHT_TABLE_SPECS.items():
        weights = (
            sum_weights_by_key(mix[kind])
            .filter("weight > 0")
            .withColumnRenamed("weight", f"{kind}_weight")
        )
        cells = lookup_join(cells, weights, spec.columns)
    return cells


def _fit_markets(cells: DataFrame) -> DataFrame:
    """Update the market factors with the month, region and channel steps, which need only each market's total."""
    markets = cells.groupBy(*MARKET, *MARKET_STEPS.values()).agg(
        expr("sum(fitted / factor) AS unscaled"), F.max("factor").alias("factor")
    )
    markets = markets.repartition("year")
    for dimension_col, weight_col in MARKET_STEPS.items():
        marginal_total = f"sum(unscaled * factor) {over(['year', dimension_col])}"
        markets = markets.withColumn(
            "factor", expr(f"factor * {weight_col} / {marginal_total}")
        )
    return markets.select(*MARKET, "factor")


def _fit_products(cells: DataFrame, market_factors: DataFrame) -> DataFrame:
    """Apply the product step and add `fitted` to each cell. A product has at most one cell per market."""
    scaled_count = "line_count * factor"
    return cells.join(market_factors, list(MARKET)).selectExpr(
        "*",
        f"{scaled_count} * product_weight / sum({scaled_count}) {over(['year', 'product_id'])} AS fitted",
    )
