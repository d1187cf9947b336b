"""Queries for the planned sales mix: weight buckets, weighted assignment and comparisons with actual sales.

The assignment queries use the transaction ID in place of a random draw, so their results are easy to verify by hand.
"""

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators import assignment, calibration, mix
from tallystar.operators.rules import standard_channel_rules
from tallystar.operators.view import sales_view
from tallystar.plans import loading
from tallystar.queries.defaults import SEED
from tallystar.queries.sql_parts import DATED_LINES, fraction
from tallystar.sources.scratch import create_scratch_folder
from tallystar.sources.tables import load_planned_mix, load_star, load_table

_WEIGHT_PARTITION_CLAUSE = "PARTITION BY kind, if(kind = 'month', NULL, year)"
_WEIGHTS = """(
    SELECT kind, year, member, sum(weight)::BIGINT AS weight
    FROM (SELECT 'month' AS kind, year, month::BIGINT AS member, weight FROM month_weights WHERE year IS NOT NULL
          UNION ALL SELECT 'region', year, region_id, weight FROM region_weights WHERE year IS NOT NULL
          UNION ALL SELECT 'channel', year, channel_id, weight FROM channel_weights WHERE year IS NOT NULL
          UNION ALL SELECT 'product', NULL, product_id, weight FROM product_weights)
    WHERE member IS NOT NULL AND weight >= 0 GROUP BY ALL)"""


def weight_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the four weight tables to cumulative weight buckets."""
    return mix.build_mix_buckets(load_planned_mix(spark, folder))


WEIGHT_BUCKETS_SQL = f"""
SELECT *,
       coalesce(sum(weight) OVER (running ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS lower_bound,
       lower_bound + weight AS upper_bound, (sum(weight) OVER ({_WEIGHT_PARTITION_CLAUSE}))::BIGINT AS total_weight
FROM {_WEIGHTS} WINDOW running AS ({_WEIGHT_PARTITION_CLAUSE} ORDER BY year, member)"""


def stable_draws(spark: SparkSession, folder: str) -> DataFrame:
    """Generate eight independent, reproducible random numbers for each transaction."""
    transaction_ids_df = load_table(spark, folder, "fact_sales").select(
        "transaction_id"
    )
    return assignment.with_random_draws(
        transaction_ids_df, "transaction_id", mix.RANDOM_DRAW_COLUMNS, SEED
    )


def _draw_index_sql(modulus: str) -> str:
    return (
        f"((transaction_id % nullif({modulus}, 0) + {modulus}) % nullif({modulus}, 0))"
    )


def weighted_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a product to each transaction in proportion to the planned product weights."""
    buckets_df = assignment.build_weight_buckets(
        load_table(spark, folder, "product_weights"), ["product_id"]
    )
    transaction_ids_df = load_table(spark, folder, "fact_sales").select(
        "transaction_id"
    )
    assigned_df = assignment.weighted_assign(
        transaction_ids_df, buckets_df, draw="transaction_id"
    )
    return assigned_df.selectExpr(
        "transaction_id", "bucket_point", "product_id AS assigned_product_id"
    )


WEIGHTED_ASSIGN_SQL = f"""
WITH buckets AS (SELECT * FROM ({WEIGHT_BUCKETS_SQL}) WHERE kind = 'product')
SELECT transaction_id, bucket_point, member AS assigned_product_id
FROM (SELECT transaction_id, {_draw_index_sql("(SELECT max(total_weight) FROM buckets)")} AS bucket_point FROM fact_sales)
     JOIN buckets ON bucket_point >= lower_bound AND bucket_point < upper_bound"""


def weighted_assign_by(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a region and a channel to each transaction using the planned weights for its year."""
    sales_df = sales_view(load_star(spark, folder), ["year"]).select(
        "transaction_id", "year"
    )
    for dimension in ("region", "channel"):
        buckets_df = assignment.build_weight_buckets(
            load_table(spark, folder, f"{dimension}_weights"),
            [f"{dimension}_id"],
            by=["year"],
        )
        sales_df = assignment.weighted_assign(
            sales_df, buckets_df, draw="transaction_id", by=["year"]
        )
    return sales_df.selectExpr(
        "transaction_id",
        "year",
        "region_id AS assigned_region_id",
        "channel_id AS assigned_channel_id",
    )


WEIGHTED_ASSIGN_BY_SQL = f"""
SELECT transaction_id, year, max(member) FILTER (kind = 'region') AS assigned_region_id,
       max(member) FILTER (kind = 'channel') AS assigned_channel_id
FROM {DATED_LINES} JOIN ({WEIGHT_BUCKETS_SQL}) USING (year)
WHERE kind IN ('region', 'channel') AND {_draw_index_sql("total_weight")} BETWEEN lower_bound AND upper_bound - 1
GROUP BY ALL HAVING count(*) = 2"""


def assign_member(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each transaction a customer, chosen uniformly from those based in its sale region."""
    star = load_star(spark, folder)
    sales_df = star.fact.select("transaction_id", "region_id")
    assigned_df = assignment.assign_member(
        sales_df,
        star["dim_customer"],
        "customer_id",
        ["region_id"],
        draw="transaction_id",
    )
    return assigned_df.selectExpr(
        *sales_df.columns,
        "group_size AS region_customers",
        "customer_id AS assigned_customer_id",
    )


ASSIGN_MEMBER_SQL = f"""
WITH members AS (
    SELECT region_id, customer_id AS assigned_customer_id,
           row_number() OVER (PARTITION BY region_id ORDER BY customer_id) - 1 AS place FROM dim_customer),
picks AS (
    SELECT transaction_id, region_id, region_customers, {_draw_index_sql("region_customers")} AS place
    FROM fact_sales JOIN (SELECT region_id, count(*) AS region_customers FROM members GROUP BY 1) USING (region_id))
SELECT * EXCLUDE (place) FROM picks JOIN members USING (region_id, place)"""


def assign_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each transaction a day, quantity and discount rate within its channel's allowed ranges."""
    view_df = sales_view(load_star(spark, folder), ["channel_name"], keep_unknown=True)
    sales_df = view_df.select("transaction_id", "channel_name")
    draw_columns = dict.fromkeys(["day", "quantity", "discount_rate"], "transaction_id")
    assigned_df = assignment.assign_ranges(
        sales_df, standard_channel_rules(spark), "channel_name", draw_columns
    )
    return assigned_df.selectExpr(
        *sales_df.columns,
        *[f"{column} AS assigned_{column}" for column in draw_columns],
    )


ASSIGN_RANGES_SQL = f"""
SELECT transaction_id, channel_name, (1 + {_draw_index_sql("28")})::INT AS assigned_day,
       quantities[1 + {_draw_index_sql("len(quantities)")}]::INT AS assigned_quantity,
       (thousandths[1 + {_draw_index_sql("len(thousandths)")}] * 0.001)::DECIMAL(4,3) AS assigned_discount_rate
FROM (SELECT transaction_id, channel_name,
             CASE channel_name WHEN 'Wholesale' THEN range(5, 51) WHEN 'Online' THEN range(1, 5) ELSE range(1, 4) END
                 AS quantities,
             if(channel_name = 'Wholesale', range(80, 180), range(0, 60)) AS thousandths
      FROM fact_sales LEFT JOIN dim_channel USING (channel_id))"""


def build_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Generate one priced fact row per transaction ID in the feed, following the planned mix."""
    return loading.build_planned_fact(
        spark, folder, create_scratch_folder(spark), SEED
    ).read("fact_sales")


def mix_vs_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the actual transaction mix by month, product, region and channel with the planned weights."""
    return mix.mix_vs_weights(load_star(spark, folder), load_planned_mix(spark, folder))


MIX_VS_WEIGHTS_SQL = f"""
WITH actual AS (
    SELECT *, count(*) AS lines
    FROM (SELECT unnest(['month', 'region', 'channel', 'product']) AS kind, unnest([year, year, year, NULL]) AS year,
                 unnest([month, region_id, channel_id, product_id]) AS member FROM {DATED_LINES})
    GROUP BY ALL)
SELECT *, {fraction("line_count", f"sum(line_count) OVER ({_WEIGHT_PARTITION_CLAUSE})")} AS actual_share,
       {fraction("weight", f"sum(weight) OVER ({_WEIGHT_PARTITION_CLAUSE})")} AS planned_share
FROM (SELECT kind, year, member, coalesce(max(lines), 0) AS line_count, coalesce(max(weight), 0) AS weight
      FROM (FROM actual UNION ALL BY NAME FROM {_WEIGHTS}) GROUP BY ALL)"""


def mix_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrate transaction counts per cell to all four weight tables using iterative proportional fitting."""
    return calibration.mix_calibration(
        load_star(spark, folder), load_planned_mix(spark, folder), sweeps=10
    )


def _scaling_step_sql(step: int) -> str:
    dimension = ("month", "region", "channel", "product")[step % 4]
    key_column = dimension if dimension == "month" else f"{dimension}_id"
    return f"""
    step_{step + 1} AS MATERIALIZED (
        SELECT c.* REPLACE (
            fitted_lines * target / sum(fitted_lines) OVER (PARTITION BY c.year, member) AS fitted_lines)
        FROM step_{step} c JOIN targets t ON kind = '{dimension}' AND t.year = c.year AND member = {key_column})"""


MIX_CALIBRATION_SQL = f"""
WITH memberships AS (
    SELECT c.*, weight
    FROM (SELECT *, unnest(['month', 'region', 'channel', 'product']) AS kind,
                 unnest([month, region_id, channel_id, product_id]) AS member
          FROM (SELECT year, month, region_id, channel_id, product_id, count(*) AS line_count
                FROM {DATED_LINES} GROUP BY ALL)) c
         JOIN {_WEIGHTS} w ON w.kind = c.kind AND w.member = c.member AND coalesce(w.year, c.year) = c.year
    WHERE weight > 0 QUALIFY count(*) OVER (PARTITION BY c.year, month, region_id, channel_id, product_id) = 4),
targets AS MATERIALIZED (
    SELECT kind, year, member, sum(sum(line_count)) OVER yearly * weight / sum(weight) OVER yearly AS target
    FROM memberships GROUP BY kind, year, member, weight WINDOW yearly AS (PARTITION BY kind, year)),
step_0 AS (
    SELECT * EXCLUDE (kind, member, weight), line_count::DOUBLE AS fitted_lines FROM memberships WHERE kind = 'month'),
{",".join(_scaling_step_sql(step) for step in range(40))}
SELECT * FROM step_40"""
