"""Approximate aggregations and sampling, for queries whose exact result would require a full shuffle or sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    hll_sketch_agg,
    lit,
    shiftrightunsigned,
    spark_partition_id,
)

from tallystar.functions.draws import stable_hash
from tallystar.model import Star
from tallystar.operators.joins import lookup_join
from tallystar.operators.ranking import top_n_per_group
from tallystar.operators.series import over
from tallystar.operators.view import sales_view
from tallystar.sources.scratch import materialize

# 2**14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
CUSTOMER_SKETCH_BITS = 14
# A KLL sketch of this size retains about 12,000 values and has a normalized rank error under 0.07% at 99%
# confidence.
QUANTILE_SKETCH_SIZE = 4096
# The number of tasks that merge one group's sketches in parallel.
MERGE_FAN_OUT = 64
# This many counters per potentially frequent pair keeps the count error below a third of the threshold.
COUNTERS_PER_FREQUENT_PAIR = 10


def customer_sketches(star: Star) -> DataFrame:
    """Build a mergeable, bounded-size HyperLogLog sketch of purchasing customers per sale region and month."""
    grain = ["region_name", "year_month", "month_index"]
    sketch = hll_sketch_agg("customer_id", CUSTOMER_SKETCH_BITS).alias("customers")
    return sales_view(star, grain).groupBy(*grain).agg(sketch)


def active_customers(sketches_df: DataFrame) -> DataFrame:
    """Estimate monthly, year-to-date and trailing 12-month distinct customers from the sketches alone."""

    def build_estimate_sql(month_filter: str) -> str:
        return f"hll_sketch_estimate(hll_union_agg(customers) FILTER (WHERE {month_filter}))"

    # Replicate each month's sketch to the twelve as-of months whose windows can include it.
    exploded_df = sketches_df.selectExpr(
        "*", "explode(sequence(month_index, month_index + 11)) AS as_of"
    )
    estimates_df = exploded_df.groupBy("region_name", "as_of").agg(
        expr("max(year_month) FILTER (WHERE month_index = as_of) AS year_month"),
        expr(f"{build_estimate_sql('month_index = as_of')} AS month_customers"),
        expr(
            f"{build_estimate_sql('month_index div 12 = as_of div 12')} AS ytd_customers"
        ),
        expr(f"{build_estimate_sql('true')} AS trailing_12m_customers"),
    )
    return estimates_df.filter("year_month IS NOT NULL").drop("as_of")


def estimate_line_quantiles(
    star: Star, group_cols: Sequence[str], percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return each group's exact line count and approximate line revenue percentiles. Estimates are observed values."""
    sketch_sql = f"kll_sketch_agg_bigint(CAST(net_revenue * 100 AS BIGINT), {QUANTILE_SKETCH_SIZE}) AS cents"
    shard_sketches_df = (
        sales_view(star, group_cols)
        .withColumn("shard", spark_partition_id() % MERGE_FAN_OUT)
        .groupBy(*group_cols, "shard")
        .agg(count("*").alias("lines"), expr(sketch_sql))
    )
    merged_df = shard_sketches_df.groupBy(*group_cols).agg(
        F.sum("lines").alias("transactions"),
        expr(f"kll_merge_agg_bigint(cents, {QUANTILE_SKETCH_SIZE}) AS cents"),
    )
    percentile_exprs = [
        f"CAST(kll_sketch_get_quantile_bigint(cents, {percentile / 100}D) * 0.01 AS DECIMAL(18,2)) AS p{percentile:d}"
        for percentile in percentiles
    ]
    return merged_df.selectExpr(*group_cols, "transactions", *percentile_exprs)


def find_frequent_purchases(lines_df: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find customer-product pairs that account for at least 1 / `one_in` of all lines. `one_in` is at most 100,000.

    The first pass builds a bounded heavy-hitters sketch per input split (Misra and Gries, 1982) and merges the
    sketches in two stages, with no false negatives. The second pass counts only those candidates, which makes
    `estimated_lines` exact and removes false positives.
    """
    num_counters = COUNTERS_PER_FREQUENT_PAIR * one_in
    pairs_df = lines_df.selectExpr(
        "customer_id", "product_id", "xxhash64(customer_id, product_id) AS pair"
    )
    pairs_by_shard = pairs_df.withColumn(
        "shard", spark_partition_id() % MERGE_FAN_OUT
    ).groupBy("shard")
    shard_sketches_df = pairs_by_shard.agg(
        expr(f"approx_top_k_accumulate(pair, {num_counters:d}) AS counts")
    )
    # Spark cannot combine an empty set of sketches. Grouping by a constant makes tasks with no input skip the combine.
    merged_df = shard_sketches_df.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(counts, {num_counters:d}) AS counts")
    )
    candidates_df = merged_df.selectExpr(
        f"explode(approx_top_k_estimate(counts, {num_counters:d}).item) AS pair"
    )
    counts_df = (
        pairs_df.join(broadcast(candidates_df), "pair", "left_semi")
        .groupBy("customer_id", "product_id")
        .agg(count("*").alias("estimated_lines"))
    )
    return counts_df.filter(
        col("estimated_lines") * one_in >= lines_df.agg(count("*")).scalar()
    )


def draw_stratified_sample(
    star: Star, strata: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Draw a reproducible simple random sample of `size` lines per stratum, with a sampling weight for each line.

    The lines with the lowest seeded hashes are selected. The first pass counts hashes in log2 buckets to find each
    stratum's exact cutoff bucket, so the second pass only sorts about twice `size` lines per stratum.
    """
    sample_hash = shiftrightunsigned(
        stable_hash("transaction_id", "spot_check", seed), 1
    ).alias("ticket")
    lines_df = sales_view(star, strata).select(
        *strata, "transaction_id", "net_revenue", sample_hash
    )
    lines_df = lines_df.withColumn("band", expr("int(log2(ticket + 1D))"))
    histogram_df = lines_df.groupBy(*strata, "band").count()
    histogram_df = histogram_df.selectExpr(
        "*", f"sum(count) {over(strata, 'band')} - count AS lower"
    )
    cutoffs_df = histogram_df.groupBy(*strata).agg(
        F.sum("count").alias("stratum_lines"),
        expr(f"max(band) FILTER (WHERE lower < {size:d}) AS last_band"),
    )
    candidates_df = lookup_join(
        lines_df, materialize(cutoffs_df), strata, spread_by="ticket"
    ).filter("band <= last_band")
    return top_n_per_group(
        candidates_df, strata, ["ticket", "transaction_id"], size, "drawn"
    ).selectExpr(
        *strata,
        f"row_number() {over(strata, 'transaction_id')} AS pick_no",
        "transaction_id",
        "net_revenue",
        "stratum_lines",
        f"stratum_lines / least(stratum_lines, {size:d}) AS sample_weight",
    )
