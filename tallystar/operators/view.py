"""Star schema queries: filter, enrich and aggregate sales lines by dimension attributes.

Only the requested dimensions are joined. A line with no match in a joined dimension is dropped, unless
`keep_unknown` is set, in which case it is retained with nulls for that dimension's attributes.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, grouping, when

from tallystar.functions.money import sum_money, total
from tallystar.model import DIMENSION_BY_KEY, SCHEMAS, Star
from tallystar.operators.joins import fits_broadcast, lookup_join, salted_join
from tallystar.sources.scratch import checkpoint, materialize

# The dimension attributes available through each foreign key. `region_name` is the region of the sale and
# `customer_region` the customer's home region. `month_index` counts months from year 0.
ATTRIBUTES_BY_KEY = {
    "date_key": (*SCHEMAS["dim_date"].names[1:], "month_index"),
    "product_id": ("product_name", "category"),
    "region_id": ("region_name", "country"),
    "channel_id": ("channel_name",),
    "customer_id": ("customer_name", "segment", "customer_region"),
}
COUNT_MEASURES = ("transactions", "quantity")
REVENUE_AND_PROFIT = ("net_revenue", "gross_profit")
LINE_TOTALS = ("transactions", *REVENUE_AND_PROFIT)

# Maps an attribute or fact column to its allowed values.
Filters = Mapping[str, Collection]


@dataclass
class _DimensionJoin:
    key: str
    table: DataFrame
    attributes: list[str]
    how: str
    filtered: bool
    whole: DataFrame

    @cached_property
    def small(self) -> bool:
        """Whether the unfiltered dimension is small enough to broadcast."""
        return fits_broadcast(self.whole)


def sales_view(
    star: Star,
    attributes: Sequence[str],
    filters: Filters | None = None,
    keep_unknown: bool = False,
) -> DataFrame:
    """Return the lines matching `filters`, with all fact columns and the given dimension attributes."""
    lines_df = _filter_fact(star, attributes, filters or {}, keep_unknown)
    salt_col = "transaction_id" if "transaction_id" in lines_df.columns else None
    joins = _plan_dimension_joins(star, attributes, filters or {}, keep_unknown)
    # Minimize shuffled data: run filtering broadcast joins before shuffle joins, and other broadcast joins after.
    for join in sorted(
        joins, key=lambda join: (join.small and not join.filtered, not join.small)
    ):
        if join.small:
            lines_df = lines_df.join(broadcast(join.table), join.key, join.how)
        else:
            lines_df = salted_join(
                lines_df, join.table, [join.key], join.how, spread_by=salt_col
            )
    return lines_df


def slice_sales(star: Star, filters: Filters) -> DataFrame:
    """Return the lines matching `filters`, with fact columns only. A name filter matches every id with that name."""
    return sales_view(star, (), filters).select(*star.fact.columns)


def summarize(
    star: Star,
    group_cols: Sequence[str],
    measures: Sequence[str],
    filters: Filters | None = None,
    keep_unknown: bool = False,
) -> DataFrame:
    """Compute exact totals grouped by dimension attributes and fact keys.

    A measure is `transactions` (the line count), `quantity`, or a fact amount column. Small dimensions are
    broadcast-joined to the lines. Customers, and any dimension too large to broadcast, are joined only after
    pre-aggregating by their key, so lines are never shuffled and a skewed key is reduced to a few partial sums.
    """
    fact_df = _filter_fact(star, group_cols, filters or {}, keep_unknown)
    deferred_joins = []
    for join in _plan_dimension_joins(star, group_cols, filters or {}, keep_unknown):
        if join.key != "customer_id" and join.small:
            fact_df = fact_df.join(broadcast(join.table), join.key, join.how)
        else:
            deferred_joins.append(join)

    deferred_attributes = {
        attribute for join in deferred_joins for attribute in join.attributes
    }
    extra_keys = [join.key for join in deferred_joins if join.key not in group_cols]
    initial_aggs = (
        reaggregate_measures(measures)
        if "transactions" in star.fact.columns
        else measure_aggregates(measures)
    )
    totals_df = fact_df.groupBy(
        *[column for column in group_cols if column not in deferred_attributes],
        *extra_keys,
    ).agg(*initial_aggs)
    for join in deferred_joins:
        totals_df = totals_df.join(join.table, join.key, join.how)
    return (
        totals_df.groupBy(*group_cols).agg(*reaggregate_measures(measures))
        if extra_keys
        else totals_df.select(*group_cols, *measures)
    )


def roll_up(
    star: Star,
    group_cols: Sequence[str],
    measures: Sequence[str],
    filters: Filters | None = None,
) -> Star:
    """Pre-aggregate the fact table and return a star that serves queries at that grain or coarser.

    Use it when several results would otherwise each scan the lines. Only attributes in `group_cols` remain available.
    """
    measures = list(dict.fromkeys(["transactions", *measures]))
    return star.replace(
        fact_sales=checkpoint(
            summarize(star, group_cols, measures, filters, keep_unknown=True)
        )
    )


def roll_up_each(
    star: Star,
    grains: Sequence[Sequence[str]],
    measures: Sequence[str],
    filters: Filters | None = None,
) -> list[Star]:
    """Roll up to several disjoint grains in one pass, using grouping sets to avoid aggregating their combinations."""
    attributes = [attribute for grain in grains for attribute in grain]
    measures = list(dict.fromkeys(["transactions", *measures]))
    grain_index = coalesce(
        *[when(grouping(grain[0]) == 0, index) for index, grain in enumerate(grains)]
    )
    lines_df = sales_view(star, attributes, filters, keep_unknown=True)
    totals_df = materialize(
        lines_df.groupingSets(grains, *attributes).agg(
            *measure_aggregates(measures), grain_index.alias("grain")
        )
    )
    rollup_dfs = [
        totals_df.filter(col("grain") == index).select(*grain, *measures)
        for index, grain in enumerate(grains)
    ]
    return [star.replace(fact_sales=rollup_df) for rollup_df in rollup_dfs]


def measure_aggregates(measures: Sequence[str]) -> list[Column]:
    """Build the aggregate expressions that compute the given measures from sales lines."""
    count_exprs = {"transactions": "count(*)", "quantity": "sum(quantity)"}
    return [
        (expr(count_exprs[name]) if name in count_exprs else sum_money(name)).alias(
            name
        )
        for name in measures
    ]


def reaggregate_measures(measures: Sequence[str]) -> list[Column]:
    """Build the aggregate expressions that sum pre-aggregated measures."""
    return [
        (F.sum(name) if name in COUNT_MEASURES else total(f"sum({name})")).alias(name)
        for name in measures
    ]


def _filter_fact(
    star: Star, attributes: Sequence[str], filters: Filters, keep_unknown: bool
) -> DataFrame:
    """Filter the fact table by every predicate that does not require a join."""
    fact_df, fact_cols = star.fact, star.fact.columns
    dim_attributes = {
        attribute
        for key_attributes in ATTRIBUTES_BY_KEY.values()
        for attribute in key_attributes
    }
    if unknown_cols := sorted(
        {*attributes, *filters} - dim_attributes - set(fact_cols)
    ):
        raise ValueError(f"the star has no attribute {', '.join(unknown_cols)}")
    if not keep_unknown and (
        rollup_cols := [
            name for name in attributes if name in dim_attributes and name in fact_cols
        ]
    ):
        fact_df = fact_df.dropna(subset=rollup_cols)
    if (years := filters.get("year")) and "date_key" in fact_cols:
        # Implied by the date dimension join, but file skipping requires a predicate on the key itself.
        fact_df = fact_df.filter(
            f"date_key BETWEEN {min(years):d}0101 AND {max(years):d}1231"
        )
    return _apply_filters(
        fact_df, {name: values for name, values in filters.items() if name in fact_cols}
    )


def _plan_dimension_joins(
    star: Star, attributes: Sequence[str], filters: Filters, keep_unknown: bool
) -> list[_DimensionJoin]:
    joins, fact_cols = [], star.fact.columns
    for key, dim_attributes in ATTRIBUTES_BY_KEY.items():
        selected_cols = [
            name
            for name in attributes
            if name in dim_attributes and name not in fact_cols
        ]
        dim_filters = {
            name: values
            for name, values in filters.items()
            if name in dim_attributes and name not in fact_cols
        }
        if not selected_cols and not dim_filters:
            continue
        if not selected_cols:
            how = "left_semi"
        else:
            how = "left" if keep_unknown and not dim_filters else "inner"
        dim_df = _apply_filters(
            _prepare_dimension(star, key, {*selected_cols, *dim_filters}, keep_unknown),
            dim_filters,
        )
        joins.append(
            _DimensionJoin(
                key,
                dim_df.select(key, *selected_cols),
                selected_cols,
                how,
                bool(dim_filters),
                star[DIMENSION_BY_KEY[key]],
            )
        )
    return joins


def _prepare_dimension(
    star: Star, key: str, required_attributes: Collection[str], keep_unknown: bool
) -> DataFrame:
    """Return the dimension table for `key`, adding any required derived attributes."""
    dim_df = star[DIMENSION_BY_KEY[key]]
    if "month_index" in required_attributes:
        dim_df = dim_df.selectExpr("*", "year * 12 + month - 1 AS month_index")
    if "customer_region" in required_attributes:
        regions_df = star["dim_region"].selectExpr(
            "region_id", "region_name AS customer_region"
        )
        dim_df = lookup_join(
            dim_df,
            regions_df,
            ["region_id"],
            "left" if keep_unknown else "inner",
            spread_by=key,
        )
    return dim_df


def _apply_filters(df: DataFrame, filters: Filters) -> DataFrame:
    for name, values in filters.items():
        df = df.filter(
            col(name).isin([values] if isinstance(values, str) else list(values))
        )
    return df
