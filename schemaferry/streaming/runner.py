"""Helpers for reading file streams and starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from schemaferry.workspace import scratch_scope


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_batch_bytes: int = 256 * 2**30,
) -> DataFrame:
    """Stream Parquet files recursively from ``path`` in size-limited micro-batches."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes
    )
    return reader.schema(schema).parquet(path)


def start_stream(
    writer: DataStreamWriter,
    batch_handler: Callable[[DataFrame], None],
    job_path: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` per micro-batch, checkpointing under ``job_path``.

    With a ``trigger_interval`` such as "5 minutes", the query runs indefinitely. Otherwise it
    processes the available data and stops, which suits scheduled jobs. The last batch may be
    reprocessed after a restart. Scratch tables created by a batch are released when it finishes.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope():
            batch_handler(batch_df)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.foreachBatch(process_batch)
        .option("checkpointLocation", f"{job_path}/checkpoint")
        .trigger(**trigger)
        .start()
    )
