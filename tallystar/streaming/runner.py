"""Read a folder as a stream and apply each micro-batch to an output folder exactly once."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tallystar.errors import CheckpointError
from tallystar.model import SCHEMAS
from tallystar.session import using_settings
from tallystar.sources import filesystem
from tallystar.sources.store import Store

STREAM_SETTINGS = {
    # Let Spark coalesce the small partitions of a cached batch, which would otherwise each become a file.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Keep pages small: a lookup in a stream's history has to read at least one Parquet page.
    "parquet.page.row.count.limit": 256,
}


@dataclass(frozen=True)
class Inbox:
    """A landing folder used as a streaming file source.

    Without a trigger `interval`, such as "5 minutes", the stream processes the available files and then stops.
    """

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Stream incoming Parquet files using the declared schema of `table`."""
        return self._reader(spark).schema(SCHEMAS[table]).parquet(self.folder)

    def read_lines(self, spark: SparkSession) -> DataFrame:
        """Stream incoming text files, one line per row in the `value` column."""
        return self._reader(spark).text(self.folder)

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        # By default, Spark ignores files that are more than a week older than the newest file.
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )


def start(
    stream_df: DataFrame,
    inbox: Inbox,
    target: str,
    apply_batch: Callable[[DataFrame, Store], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream that calls `apply_batch` per micro-batch and publishes its changes as one release of `target`.

    Spark replays the last batch after a restart. Each release records its batch ID, so a published batch is not
    applied twice, and an unpublished batch has no visible effect. The checkpoint is also stored in `target`.
    If only the output or the checkpoint is lost or restored, batch IDs no longer match the data and the stream fails.
    """
    checkpoint_dir = f"{target}/_stream"

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        output = Store(batch_df.sparkSession, target)
        stream_id = json.loads(
            filesystem.read_text(batch_df.sparkSession, f"{checkpoint_dir}/metadata")
        )["id"]
        last_batch_id = output.notes.get("batch_id", -1)
        last_stream_id = output.notes.get("stream_id", stream_id)
        if last_stream_id != stream_id or batch_id not in (
            last_batch_id,
            last_batch_id + 1,
        ):
            raise CheckpointError(
                f"{target} ends at batch {last_batch_id} of stream {last_stream_id}, but {checkpoint_dir} goes on with batch "
                f"{batch_id} of stream {stream_id}; restore both from the same moment, or start in a new folder"
            )
        if batch_id == last_batch_id:
            # Stateful operators commit their state only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        apply_batch(batch_df, output)
        output.notes.update(batch_id=batch_id, stream_id=stream_id)
        output.publish()

    trigger = (
        {"processingTime": inbox.interval} if inbox.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(publish_batch)
        .trigger(**trigger)
    )
    with using_settings(stream_df.sparkSession, STREAM_SETTINGS):
        return writer.option("checkpointLocation", checkpoint_dir).start()
