"""Hourly failure rates and alerts for a running migration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from schemaferry.functions.history_rows import failed
from schemaferry.functions.times import utc_hour
from schemaferry.model import HISTORY_SCHEMA
from schemaferry.sources.merged_table import MergedTable
from schemaferry.sources.relations import empty_relation
from schemaferry.streaming.runner import start_stream


class FailureMonitor:
    """Tracks row and failure counts per process and UTC hour, stored under ``path``.

    There is no watermark, so a row is counted in its event-time hour however late it arrives. The
    state is one row per process and hour, which is a few tens of thousands of rows per year.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        schema = _aggregate_hourly_counts(empty_relation(spark, HISTORY_SCHEMA)).schema
        self._table = MergedTable(spark, f"{path}/hours", schema, _get_latest_counts)

    def start(
        self, history_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that upserts the changed hourly counts after each batch."""
        writer = _aggregate_hourly_counts(history_df).writeStream.outputMode("update")
        return start_stream(writer, self._table.merge, self._path, trigger_interval)

    def read(self, min_failures: int = 5, min_rate: float = 0.25) -> DataFrame:
        """Return the hourly counts and failure rates. ``alert`` is true when both thresholds are met."""
        alert = (F.col("failures") >= min_failures) & (
            F.col("failure_rate") >= min_rate
        )
        return (
            self._table.read()
            .withColumn("failure_rate", F.col("failures") / F.col("row_count"))
            .withColumn("alert", alert)
        )


def _aggregate_hourly_counts(history_df: DataFrame) -> DataFrame:
    return history_df.groupBy(
        "process", utc_hour(F.col("timestamp")).alias("hour_start")
    ).agg(F.count("*").alias("row_count"), F.count_if(failed()).alias("failures"))


def _get_latest_counts(published: DataFrame) -> DataFrame:
    """Return the latest counts per process and hour. Counts never decrease, so take the maximum."""
    return published.groupBy("process", "hour_start").agg(
        F.max("row_count").alias("row_count"), F.max("failures").alias("failures")
    )
