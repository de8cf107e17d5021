"""Maintain a table of each object's latest status from a stream of history rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from schemaferry.functions.history_rows import has_object_name, succeeded
from schemaferry.model import HISTORY_SCHEMA, STATUS_KEY
from schemaferry.sources.merged_table import MergedTable
from schemaferry.sources.relations import empty_relation
from schemaferry.streaming.runner import start_stream


class StatusTracker:
    """Track the latest status per object, process and catalog in a table under ``path``.

    The status is a max aggregate, so the stream needs no state store or watermark: late-arriving
    rows cannot overwrite newer ones, and reprocessing a batch after a restart is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        schema = _history_to_status(empty_relation(spark, HISTORY_SCHEMA)).schema
        self._table = MergedTable(spark, f"{path}/status", schema, _get_latest_statuses)

    def start(
        self, history_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that upserts each micro-batch into the status table."""
        return start_stream(
            _history_to_status(history_df).writeStream,
            self._table.merge,
            self._path,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return the current status for each key.

        Includes the latest row's ``result``, ``pass_number`` and ``last_at``, plus
        ``last_success_at``.
        """
        return self._table.read()


def _history_to_status(history_df: DataFrame) -> DataFrame:
    return history_df.where(has_object_name()).select(
        *STATUS_KEY,
        "result",
        "pass_number",
        F.col("timestamp").alias("last_at"),
        F.when(succeeded(), F.col("timestamp")).alias("last_success_at"),
    )


def _get_latest_statuses(statuses: DataFrame) -> DataFrame:
    latest = F.max(F.struct("last_at", "pass_number", "result"))
    return statuses.groupBy(STATUS_KEY).agg(
        *[latest[field].alias(field) for field in ("result", "pass_number", "last_at")],
        F.max("last_success_at").alias("last_success_at"),
    )
