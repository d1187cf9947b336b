"""Generate fact lines from a planned mix of months, products, regions and channels, and compare actuals to plan."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from tallystar.model import FACT_COLUMNS, Star
from tallystar.operators.assignment import (
    assign_member,
    assign_ranges,
    with_random_draws,
    filter_valid_weights,
    build_weight_buckets,
    weighted_assign,
)
from tallystar.operators.joins import lookup_join
from tallystar.operators.pricing import price_lines
from tallystar.operators.series import share
from tallystar.operators.stacking import union_all
from tallystar.operators.view import sales_view
from tallystar.session import run_concurrently
from tallystar.sources.scratch import materialize


class WeightTableSpec(NamedTuple):
    """Key columns of a weight table. Weights are relative within `series`, and the last of `keys` is the member."""

    keys: tuple[str, ...]
    series: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """All columns that identify a weight."""
        return [*self.series, *self.keys]


WEIGHT_TABLE_SPECS = {
    "month": WeightTableSpec(keys=("year", "month")),
    "region": WeightTableSpec(keys=("region_id",), series=("year",)),
    "channel": WeightTableSpec(keys=("channel_id",), series=("year",)),
    "product": WeightTableSpec(keys=("product_id",)),
}
RANDOM_DRAW_COLUMNS = (
    "r_month",
    "r_day",
    "r_region",
    "r_product",
    "r_channel",
    "r_qty",
    "r_disc",
    "r_cust",
)

# Maps each kind in `WEIGHT_TABLE_SPECS` to its weight table.
PlannedMix = Mapping[str, DataFrame]


def _normalise_weight_keys(kind: str, df: DataFrame) -> DataFrame:
    """Normalise a table's key columns to `kind`, `year` and `member`, so that all kinds can be unioned."""
    key_cols = WEIGHT_TABLE_SPECS[kind].columns
    year_expr = "year" if "year" in key_cols else "CAST(NULL AS INT) AS year"
    value_cols = [column for column in df.columns if column not in key_cols]
    return df.selectExpr(
        f"'{kind}' AS kind",
        year_expr,
        f"CAST({key_cols[-1]} AS BIGINT) AS member",
        *value_cols,
    )


def build_mix_buckets(mix: PlannedMix) -> DataFrame:
    """Union the cumulative weight buckets of all four weight tables."""
    return union_all(
        _normalise_weight_keys(
            kind, build_weight_buckets(mix[kind], spec.keys, spec.series)
        )
        for kind, spec in WEIGHT_TABLE_SPECS.items()
    )


def mix_vs_weights(star: Star, mix: PlannedMix) -> DataFrame:
    """Compare each member's actual share of dated lines with its planned share, even if it has only one of the two."""
    # Month, region and channel have low combined cardinality, so one grouping set covers all three.
    market_cols = ["year", "month", "region_id", "channel_id"]
    product_cols = ["product_id"]
    grouped = sales_view(star, ["year", "month"]).groupingSets(
        [market_cols, product_cols], *market_cols, *product_cols
    )
    actual = grouped.agg(count("*").alias("transactions")).selectExpr(
        """stack(4, 'month', CAST(month AS BIGINT), 'region', region_id, 'channel', channel_id, 'product', product_id)
           AS (kind, member)""",
        "year",
        "transactions",
    )
    planned = [
        _normalise_weight_keys(kind, filter_valid_weights(mix[kind]))
        for kind in WEIGHT_TABLE_SPECS
    ]
    members = (
        union_all([actual.filter("member IS NOT NULL"), *planned])
        .groupBy("kind", "year", "member")
        .agg(
            expr("coalesce(sum(transactions), 0) AS line_count"),
            expr("coalesce(sum(weight), 0) AS weight"),
        )
    )
    yearly_kinds = ", ".join(
        f"'{kind}'" for kind, spec in WEIGHT_TABLE_SPECS.items() if spec.series
    )
    series = ["kind", f"if(kind IN ({yearly_kinds}), year, NULL)"]
    return members.withColumns(
        {
            "actual_share": share("line_count", series),
            "planned_share": share("weight", series),
        }
    )


def _filter_feasible_weights(mix: PlannedMix, star: Star) -> dict[str, DataFrame]:
    """Keep the positive weights that can produce a complete line, so that no later step of `build_fact` drops rows."""
    weights = {
        kind: filter_valid_weights(df).filter("weight > 0") for kind, df in mix.items()
    }
    regions = weights["region"].join(
        star["dim_customer"].select("region_id").distinct(), "region_id", "left_semi"
    )
    channels = weights["channel"].join(star["dim_channel"], "channel_id", "left_semi")
    valid_months = weights["month"].filter(
        "year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12"
    )
    return {
        "month": valid_months.join(regions, "year", "left_semi").join(
            channels, "year", "left_semi"
        ),
        "region": regions,
        "channel": channels,
        "product": weights["product"].join(
            star["dim_product"], "product_id", "left_semi"
        ),
    }


def can_generate_lines(mix: PlannedMix, star: Star) -> bool:
    """Return whether the plan has a feasible month and product to sample. If not, `build_fact` returns no lines."""
    weights = _filter_feasible_weights(mix, star)
    return not (weights["month"].isEmpty() or weights["product"].isEmpty())


def build_fact(
    transaction_ids: DataFrame, mix: PlannedMix, rules: DataFrame, star: Star, seed: int
) -> DataFrame:
    """Generate one priced fact line per `transaction_id`, following the planned mix and the channel rules.

    Only the product, channel and customer dimensions of `star` are used. The month is sampled first, because region
    and channel weights depend on its year.
    """
    weights = _filter_feasible_weights(mix, star)
    bucket_tables = run_concurrently(
        transaction_ids.sparkSession,
        *[
            partial(
                materialize, build_weight_buckets(weights[kind], spec.keys, spec.series)
            )
            for kind, spec in WEIGHT_TABLE_SPECS.items()
        ],
    )
    lines = with_random_draws(
        transaction_ids.select("transaction_id"),
        "transaction_id",
        RANDOM_DRAW_COLUMNS,
        seed,
    )
    for (kind, spec), buckets in zip(
        WEIGHT_TABLE_SPECS.items(), bucket_tables, strict=True
    ):
        lines = weighted_assign(lines, buckets, f"r_{kind}", spec.series)
    lines = lookup_join(
        lines, star["dim_channel"], ["channel_id"], spread_by="transaction_id"
    )
    range_draws = {"day": "r_day", "quantity": "r_qty", "discount_rate": "r_disc"}
    lines = assign_ranges(lines, rules, "channel_name", range_draws)
    lines = assign_member(
        lines, star["dim_customer"], "customer_id", ["region_id"], "r_cust"
    )
    dated_lines = lines.withColumn(
        "date_key", expr("year * 10000L + month * 100 + day")
    )
    return price_lines(dated_lines, star["dim_product"]).select(*FACT_COLUMNS)
