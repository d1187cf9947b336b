"""Weighted assignment of categories and values to rows.

Every operator takes a *draw*, an integer column of the row, and is a pure function of it. With draws from
`with_random_draws`, assignments are deterministic across recomputation, so rows are never lost or duplicated.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tallystar.functions.draws import stable_random_int
from tallystar.operators.joins import lookup_join, materialize_unless_small
from tallystar.operators.ranking import with_position
from tallystar.operators.rules import with_rule
from tallystar.operators.series import over


def with_random_draws(
    df: DataFrame, key: str, names: Sequence[str], seed: int
) -> DataFrame:
    """Add one independent 32-bit random number per name, determined by the seed, the name and the row's key."""
    return df.withColumns({name: stable_random_int(key, name, seed) for name in names})


def filter_valid_weights(weights: DataFrame) -> DataFrame:
    """Drop rows with any null or a negative `weight` from a manually maintained weight table."""
    return weights.dropna().filter("weight >= 0")


def sum_weights_by_key(weights: DataFrame) -> DataFrame:
    """Sum the valid weights for each key."""
    keys = [column for column in weights.columns if column != "weight"]
    return (
        filter_valid_weights(weights)
        .groupBy(*keys)
        .agg(F.sum("weight").alias("weight"))
    )


def build_weight_buckets(
    weights: DataFrame, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Build cumulative weight ranges [`lower_bound`, `upper_bound`), starting at 0 within each `by` group."""
    cumulative_weight = f"sum(weight) {over(by, ', '.join(order_by))}"
    return sum_weights_by_key(weights.select(*by, *order_by, "weight")).selectExpr(
        "*",
        f"{cumulative_weight} - weight AS lower_bound",
        f"{cumulative_weight} AS upper_bound",
        f"sum(weight) {over(by)} AS total_weight",
    )


def weighted_assign(
    df: DataFrame, buckets: DataFrame, draw: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the keys of the bucket containing `bucket_point`, which is the draw modulo the total weight.

    With `by`, each row uses the buckets of its own group. Rows whose group has no weight are dropped.
    """
    buckets = buckets.filter("weight > 0")
    # A pure range join would compare every row with every bucket. Splitting the total into as many equal-width bins
    # as there are buckets makes it an equi-join with about two candidates per row.
    buckets_with_width = buckets.selectExpr(
        "*", f"total_weight div count(*) {over(by)} AS _bin_width"
    )
    scale = expr("max(struct(total_weight, _bin_width)) AS _scale")
    if by:
        scaled_df = lookup_join(
            df, buckets_with_width.groupBy(*by).agg(scale), by, spread_by=draw
        )
    else:
        scaled_df = df.withColumn("_scale", buckets_with_width.agg(scale).scalar())
    points = scaled_df.withColumn(
        "bucket_point", expr(f"pmod({draw}, _scale.total_weight)")
    )
    points = points.withColumn("_bin", expr("bucket_point div _scale._bin_width")).drop(
        "_scale"
    )
    bins = buckets_with_width.selectExpr(
        "*",
        "explode(sequence(lower_bound div _bin_width, (upper_bound - 1) div _bin_width)) AS _bin",
    )
    return (
        lookup_join(points, bins, [*by, "_bin"], spread_by=draw)
        .filter("bucket_point >= lower_bound AND bucket_point < upper_bound")
        .drop(
            "_bin", "_bin_width", "weight", "lower_bound", "upper_bound", "total_weight"
        )
    )


def assign_member(
    df: DataFrame, members: DataFrame, member_col: str, by: Sequence[str], draw: str
) -> DataFrame:
    """Add `member_col`, sampled uniformly from the row's group, and `group_size`. Rows with no members are dropped.

    Members are indexed by ascending id and selected by the draw modulo the group size. Groups may be of any size.
    """
    members = members.select(*by, member_col).dropna()
    group_sizes = materialize_unless_small(
        members.groupBy(*by).agg(count("*").alias("group_size"))
    )
    indexed_members = with_position(members, by, [member_col]).drop("group_size")
    assigned_df = lookup_join(df, group_sizes, by, spread_by=draw).withColumn(
        "position", expr(f"pmod({draw}, group_size)")
    )
    return lookup_join(
        assigned_df, indexed_members, [*by, "position"], spread_by=draw
    ).drop("position")


def assign_ranges(
    df: DataFrame, rules: DataFrame, by: str, draws: Mapping[str, str]
) -> DataFrame:
    """Add each column in `draws`, using its draw to select a value from the row's allowed min/max/step range."""
    step_counts = {
        f"{name}_count": expr(f"({name}_max - {name}_min) div {name}_step + 1")
        for name in draws
    }
    types = dict(rules.dtypes)
    value_exprs = {
        name: expr(
            f"CAST(rule.{name}_min + rule.{name}_step * pmod({draw}, rule.{name}_count) AS {types[f'{name}_min']})"
        )
        for name, draw in draws.items()
    }
    return (
        with_rule(df, rules.withColumns(step_counts), by)
        .withColumns(value_exprs)
        .drop("rule")
    )
