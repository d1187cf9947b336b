"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, avg, col, count, datediff, lit, struct

from tallystar.functions.money import sum_money
from tallystar.model import Star
from tallystar.models.training import prepare_training_points
from tallystar.operators.view import sales_view
from tallystar.sources.scratch import materialize

FEATURES = {
    "recency": "log1p(recency_days)",
    "frequency": "log1p(transactions)",
    "spend": "log1p(greatest(total_revenue, 0))",
}
# Clustering has converged when at most this fraction of customers is closer to another cluster's mean.
MAX_MISPLACED = 0.01
MAX_REFINEMENT_ITERATIONS = 200
# Squared distances below this are rounding error in the cluster mean.
DISTANCE_EPSILON = 1e-30


def cluster_customers(star: Star, clusters: int = 5, seed: int = 42) -> DataFrame:
    """Return each customer's recency, line count, revenue and k-means `cluster_no`, numbered by ascending mean revenue.

    The features are log-transformed and standardised so that none dominates because of its scale or skew.
    """
    totals = materialize(
        sales_view(star, ["full_date"])
        .groupBy("customer_id")
        .agg(
            F.max("full_date").alias("last_purchase"),
            count("*").alias("transactions"),
            sum_money("net_revenue").alias("total_revenue"),
        )
    )
    [as_of_date] = totals.agg(F.max("last_purchase")).first()
    recency = datediff(lit(as_of_date).cast("date"), "last_purchase").alias(
        "recency_days"
    )
    customers = totals.select("customer_id", recency, "transactions", "total_revenue")
    if as_of_date is None:
        return customers.withColumn("cluster_no", lit(1))

    features_df = _standardise_features(customers)
    # Unlike the block solver, the row solver handles initialisation returning fewer than k centres.
    k_means = KMeans(
        k=clusters, seed=seed, weightCol="weight", maxIter=100, tol=0.005, solver="row"
    )
    initial_centres = k_means.fit(
        prepare_training_points(features_df, list(FEATURES))
    ).clusterCenters()
    assigned_df = _with_nearest_centre(
        features_df, _refine_centres(features_df, initial_centres, clusters)
    )

    mean_revenues = sorted(
        assigned_df.groupBy("centre").agg(avg("total_revenue")).collect(),
        key=lambda row: row[::-1],
    )
    cluster_no = array_position(
        lit([centre for centre, _ in mean_revenues]), col("centre")
    ).cast("int")
    return assigned_df.select(*customers.columns, cluster_no.alias("cluster_no"))


def _refine_centres(features_df: DataFrame, centres: list, clusters: int) -> list:
    """Run further k-means iterations until no cluster is empty and the assignments converge.

    K-means stops once its centres barely move. Extreme outliers compress the other standardised points, so it can
    stop too early and leave clusters empty. An empty cluster is reseeded with the point farthest from its centre.
    """
    # Decimal sums do not depend on summation order.
    exact_means = [
        avg(col(name).cast("decimal(30, 20)")).cast("double") for name in FEATURES
    ]
    for _ in range(MAX_REFINEMENT_ITERATIONS):
        assigned_df = _with_nearest_centre(features_df, centres)
        means = [
            mean
            for _, *mean in sorted(
                assigned_df.groupBy("centre").agg(*exact_means).collect()
            )
        ]
        if len(means) < clusters:
            [(distance, *farthest_point)] = assigned_df.agg(
                F.max(struct("distance", *FEATURES))
            ).first()
            if distance < DISTANCE_EPSILON:
                break
            means.append(farthest_point)
        else:
            reassigned_df = _with_nearest_centre(
                assigned_df.selectExpr(*FEATURES, "centre AS earlier"), means
            )
            if (
                reassigned_df.selectExpr("avg(int(centre <> earlier))").first()[0]
                <= MAX_MISPLACED
            ):
                break
        centres = means
    return centres


def _with_nearest_centre(features_df: DataFrame, centres: list) -> DataFrame:
    """Add the 1-based index of the nearest `centre` and the squared `distance` to it."""
    distances = [
        " + ".join(
            f"pow({name} - {coord:.16e}, 2)"
            for name, coord in zip(FEATURES, centre, strict=True)
        )
        for centre in centres
    ]
    return features_df.selectExpr(
        "*", f"array({', '.join(distances)}) AS distances"
    ).selectExpr(
        "*",
        "array_min(distances) AS distance",
        "array_position(distances, array_min(distances)) AS centre",
    )


def _standardise_features(customers: DataFrame) -> DataFrame:
    """Add the features, scaled to zero mean and unit variance. Constant features are set to 0."""
    moments = customers.selectExpr(
        *[
            f"struct(avg({x}), if(min({x}) < max({x}), stddev_pop({x}), 0))"
            for x in FEATURES.values()
        ]
    ).first()
    # Round to ten significant digits, since the remaining digits depend on Spark's summation order.
    scaled_exprs = [
        f"({expr} - {mean:.9e}) / {stddev:.9e} AS {name}" if stddev else f"0D AS {name}"
        for (name, expr), (mean, stddev) in zip(FEATURES.items(), moments, strict=True)
    ]
    return customers.selectExpr("*", *scaled_exprs)
