"""Repeat purchase prediction for the coming months.

A logistic regression is trained on customer snapshots from one period earlier, labelled by whether the customer then
bought again. Both features and labels precede the cut-off, so there is no leakage from the prediction period.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallystar.functions.money import sum_money, total_or_zero
from tallystar.functions.periods import month_index
from tallystar.model import Star
from tallystar.models.training import prepare_training_points
from tallystar.operators.ranking import with_rank
from tallystar.operators.view import sales_view
from tallystar.sources.scratch import materialize

# Lines per day while the customer was active; the added month keeps a single purchase from looking like a daily habit.
_PURCHASE_RATE = "(lines / (datediff(last_day, first_day) + 30))"
FEATURES = {
    "silence": "log1p(datediff(cutoff, last_day))",
    "frequency": "ln(lines)",
    "recent_frequency": "log1p(recent_lines)",
    "pace": f"ln{_PURCHASE_RATE}",
    "purchases_missed": f"log1p({_PURCHASE_RATE} * datediff(cutoff, last_day))",
}


def _customer_snapshot_expr(cutoff_month: int, period_months: int) -> str:
    """Build the SQL aggregate for a customer's purchase history and label as of the end of `cutoff_month`."""
    cutoff_filter = f"FILTER (WHERE month_index <= {cutoff_month})"
    return f"""struct(last_day(make_date({cutoff_month // 12}, {cutoff_month % 12 + 1}, 1)) AS cutoff,
                      count(*) {cutoff_filter} AS lines,
                      min(full_date) {cutoff_filter} AS first_day,
                      max(full_date) {cutoff_filter} AS last_day,
                      count_if(month_index BETWEEN {cutoff_month - period_months + 1} AND {cutoff_month}) AS recent_lines,
                      bool_or(month_index BETWEEN {cutoff_month + 1} AND {cutoff_month + period_months}) AS bought_again)"""


def _with_features(customers: DataFrame, snapshot_col: str) -> DataFrame:
    existing_customers = customers.select(
        "customer_id", "recent_revenue", f"{snapshot_col}.*"
    ).filter("lines > 0")
    return existing_customers.selectExpr(
        "*", *[f"{expr} AS {name}" for name, expr in FEATURES.items()]
    )


def predict_repeat_purchases(star: Star, through: str, months: int = 3) -> DataFrame:
    """Predict the probability of a purchase in the next `months` for customers who had bought by the end of `through`.

    `through` is formatted as YYYY-MM. `bought_again` is the observed outcome in the prediction period, and
    `recent_revenue` is the customer's revenue in the preceding period.
    """
    cutoff_month = month_index(through)
    in_recent_period = (
        f"month_index BETWEEN {cutoff_month - months + 1} AND {cutoff_month}"
    )
    customers = materialize(
        sales_view(star, ["full_date", "month_index"])
        .groupBy("customer_id")
        .agg(
            F.expr(
                f"{_customer_snapshot_expr(cutoff_month - months, months)} AS rehearsal"
            ),
            F.expr(f"{_customer_snapshot_expr(cutoff_month, months)} AS present"),
            sum_money(f"if({in_recent_period}, net_revenue, NULL)").alias(
                "recent_revenue"
            ),
        )
    )
    probability = _fit_probability_model(_with_features(customers, "rehearsal"))
    return _with_features(customers, "present").select(
        "customer_id",
        F.expr("lines AS prior_lines"),
        F.expr("last_day AS last_purchase"),
        probability.alias("repeat_probability"),
        "bought_again",
        total_or_zero("recent_revenue").alias("recent_revenue"),
    )


def _fit_probability_model(training_df: DataFrame) -> Column:
    """Fit the model and return its probability expression, or a constant if there are fewer than two classes."""
    labelled_df = training_df.withColumn(
        "label", F.expr("CAST(bought_again AS DOUBLE)")
    )
    points = prepare_training_points(labelled_df, list(FEATURES), keep=["label"])
    customer_count, repeat_count = points.selectExpr(
        "coalesce(sum(weight), 0)", "coalesce(sum(weight) FILTER (WHERE label = 1), 0)"
    ).first()
    if repeat_count in (0, customer_count):
        return lit((repeat_count + 1) / (customer_count + 2))
    regression = LogisticRegression(weightCol="weight", regParam=0.001, tol=1e-5)
    model = regression.fit(points)
    # Six decimals are precise enough, and drop the trailing digits that depend on task completion order.
    terms = " + ".join(
        f"{coef:.6f}D * {name}"
        for name, coef in zip(FEATURES, model.coefficients, strict=True)
    )
    return F.expr(f"1 / (1 + exp(-({model.intercept:.6f}D + {terms})))")


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Evaluate the probabilities against `bought_again`, returning one row of metrics and the recent revenue at risk.

    The metrics are the exact ROC AUC, with ties counting half, and the mean squared error (Brier score) of the model
    and of the best constant predictor. AUC is computed from the repeat buyers' rank sum, using average ranks for ties.
    """
    outcomes = predictions.select(
        "customer_id", "repeat_probability", "bought_again", "recent_revenue"
    )
    rank_groups = with_rank(
        outcomes, "repeat_probability", "customer_id", "place"
    ).groupBy("place")
    rank_totals = rank_groups.agg(
        F.expr("double(count_if(bought_again)) AS stayed"),
        F.expr("double(count_if(NOT bought_again)) AS lapsed"),
        F.expr("sum(pow(repeat_probability - int(bought_again), 2)) AS squared_error"),
        F.expr("sum((1 - repeat_probability) * recent_revenue) AS at_risk"),
    )
    discordant_pairs = "sum(stayed * (place + (stayed + lapsed - 1) / 2)) - sum(stayed) * (sum(stayed) + 1) / 2"
    return rank_totals.selectExpr(
        "bigint(coalesce(sum(stayed + lapsed), 0)) AS customers",
        f"1 - try_divide({discordant_pairs}, sum(stayed) * sum(lapsed)) AS area_under_roc",
        "sum(squared_error) / sum(stayed + lapsed) AS mean_squared_error",
        "sum(stayed) * sum(lapsed) / pow(sum(stayed + lapsed), 2) AS constant_squared_error",
        "round(sum(at_risk), 2) AS revenue_at_risk",
    )
