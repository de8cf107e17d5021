"""Process include lists as teams add them to an input directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from schemaferry.functions.times import from_micros
from schemaferry.model import EXTRACTION, OBJECT_KEY, SELECTIVE_PASS
from schemaferry.operators.fetch import fetch_definitions
from schemaferry.operators.lists import expand_list, get_invalid_entries
from schemaferry.operators.skew import join_skewed
from schemaferry.sources.history_table import HistoryTable, RunMetadata
from schemaferry.sources.list_files import stream_list_folder
from schemaferry.sources.merged_table import MergedTable
from schemaferry.sources.warehouse import Warehouse
from schemaferry.streaming.runner import start_stream
from schemaferry.workspace import get_shuffle_partitions

_RECEIPTS_SCHEMA = (
    "list_file STRING, db STRING, object STRING, object_type STRING, "
    "error_message STRING, result STRING"
)
_REJECTS_SCHEMA = (
    "list_file STRING, entry STRING, entry_type STRING, copies BIGINT, verdict STRING"
)


class ListFileProcessor:
    """Runs a selective extraction for each list file and stores the results under ``path``.

    Files in the same batch share one run, so an object listed in several files is fetched and
    logged once, and appears in each file's results. The run uses the batch timestamp, which Spark
    stores in the checkpoint. A batch replayed after a restart therefore finds the rows it already
    logged, and fetches only the remaining objects.
    """

    def __init__(self, warehouse: Warehouse, history: HistoryTable, path: str):
        self._warehouse = warehouse
        self._history = history
        self._path = path
        spark = history.spark
        self._receipts = MergedTable(
            spark, f"{path}/receipts", StructType.fromDDL(_RECEIPTS_SCHEMA)
        )
        self._rejects = MergedTable(
            spark, f"{path}/rejects", StructType.fromDDL(_REJECTS_SCHEMA)
        )

    def start(
        self, input_path: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start processing CSV files under ``input_path``. Files must be placed there atomically."""
        entries_df = stream_list_folder(self._history.spark, input_path)
        timestamped_df = entries_df.withColumn("batch_at", F.current_timestamp())
        return start_stream(
            timestamped_df.writeStream, self._serve, self._path, trigger_interval
        )

    def receipts(self) -> DataFrame:
        """Return the objects selected by each file, with their extraction results."""
        return self._receipts.read()

    def rejects(self) -> DataFrame:
        """Return the invalid entries in each file, with their rejection reasons."""
        return self._rejects.read()

    def _serve(self, entries_df: DataFrame) -> None:
        # Coalesce because Spark creates a task for every few files, however small they are.
        entries_df = entries_df.coalesce(
            get_shuffle_partitions(entries_df.sparkSession)
        ).persist()
        requested_df = expand_list(
            entries_df, self._warehouse.dictionary, ["list_file"]
        ).persist()
        try:
            batch_micros = entries_df.agg(F.unix_micros(F.max("batch_at"))).first()[0]
            if batch_micros is not None:
                self._extract(
                    requested_df,
                    RunMetadata(EXTRACTION, SELECTIVE_PASS, from_micros(batch_micros)),
                )
                self._rejects.merge(get_invalid_entries(entries_df, ["list_file"]))
        finally:
            requested_df.unpersist()
            entries_df.unpersist()

    def _extract(self, requested_df: DataFrame, run: RunMetadata) -> None:
        history = self._history
        objects_df = requested_df.select(OBJECT_KEY).distinct()
        pending_df = objects_df.join(history.rows_of(run), OBJECT_KEY, "left_anti")
        history.log(
            run, fetch_definitions(pending_df, self._warehouse.definitions, few=True)
        )
        self._receipts.merge(
            join_skewed(requested_df, history.rows_of(run), OBJECT_KEY)
        )
