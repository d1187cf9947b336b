"""Job that persists compact sketches so that later queries can avoid scanning the fact table."""

from pyspark.sql import SparkSession

from tallystar.operators.sketches import customer_sketches
from tallystar.session import clone_session
from tallystar.sources.store import Store
from tallystar.sources.tables import load_star

# By default, Spark falls back to sort-based aggregation above 128 sketches per task. 4096 sketches use at most 64 MiB.
SKETCH_SETTINGS = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 4096}


def store_customer_sketches(spark: SparkSession, source: str, target: str) -> Store:
    """Publish `customer_sketches`, with one distinct-customer sketch per sale region and month."""
    output = Store(spark, target)
    output.write(
        "customer_sketches",
        customer_sketches(load_star(clone_session(spark, SKETCH_SETTINGS), source)),
    )
    output.publish()
    return output
