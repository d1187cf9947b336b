"""Training data preparation for reproducible MLlib fits."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count

from tallystar.sources.scratch import checkpoint, materialize

POINTS_PER_TASK = 100_000


def prepare_training_points(
    df: DataFrame, feature_cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate rows, adding their exact values as the `features` vector and their occurrence count as `weight`.

    MLlib's random sampling depends on partitioning and row order, so the points are partitioned and sorted by value.
    """
    points = materialize(
        df.groupBy(*feature_cols, *keep).agg(count("*").alias("weight"))
    )
    partitioned_df = points.repartition(
        1 + points.count() // POINTS_PER_TASK, *feature_cols
    )
    vector = array_to_vector(array(*feature_cols))
    return checkpoint(
        partitioned_df.sortWithinPartitions(*points.columns).withColumn(
            "features", vector
        )
    )
