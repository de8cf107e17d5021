"""A queue of objects to extract, populated from a stream of data dictionary rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from schemaferry.model import OBJECT_KEY
from schemaferry.operators.inventory import get_database_names, get_extractable_entries
from schemaferry.operators.skew import join_skewed
from schemaferry.operators.status import get_last_extraction_times
from schemaferry.sources.appends import isolated_append_options
from schemaferry.sources.folders import Folder
from schemaferry.sources.relations import empty_relation
from schemaferry.streaming.runner import start_stream
from schemaferry.workspace import materialize

_QUEUE_SCHEMA = "db STRING, object STRING, object_type STRING, reason STRING, extracted_at TIMESTAMP"


@dataclass(frozen=True)
class ChangeQueue:
    """Enqueues each new or altered database object once, in a table under ``path``.

    ``databases`` and ``history`` are used as of the start of the stream. Each batch appends only
    objects that are not already queued, so batches can be replayed or arrive out of order.
    """

    databases: DataFrame
    history: DataFrame
    path: str

    def start(
        self, dictionary_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query. The history is aggregated once, not for every batch."""
        last_extracted_df = materialize(get_last_extraction_times(self.history))

        def enqueue(batch_df: DataFrame) -> None:
            pending_df = self._due(batch_df, last_extracted_df)
            pending_df.write.options(**isolated_append_options()).mode(
                "append"
            ).parquet(self._queue.path)

        return start_stream(
            dictionary_df.writeStream, enqueue, self.path, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return the queued objects with their ``reason`` (new or altered) and ``extracted_at``."""
        spark = self.history.sparkSession
        schema = StructType.fromDDL(_QUEUE_SCHEMA)
        if not self._queue.exists():
            return empty_relation(spark, schema)
        return spark.read.schema(schema).parquet(self._queue.path)

    @property
    def _queue(self) -> Folder:
        return Folder(self.history.sparkSession, self.path) / "queue"

    def _due(self, dictionary_df: DataFrame, last_extracted_df: DataFrame) -> DataFrame:
        """Return the batch's new or altered objects that are not already queued.

        The large tables are first filtered to the batch's objects with semi joins. Outer and anti
        joins cannot broadcast the small batch, and would shuffle those tables in full.
        """
        db_names_df = get_database_names(self.databases)
        objects_df = materialize(
            join_skewed(
                get_extractable_entries(dictionary_df), db_names_df, ["db"], "left_semi"
            )
            .groupBy(OBJECT_KEY)
            .agg(F.max("lastaltertimestamp").alias("altered_at"))
        )
        reason = F.when(F.col("extracted_at").isNull(), "new").when(
            F.col("altered_at") > F.col("extracted_at"), "altered"
        )
        return (
            objects_df.join(
                last_extracted_df.join(objects_df, OBJECT_KEY, "left_semi"),
                OBJECT_KEY,
                "left",
            )
            .select(*OBJECT_KEY, reason.alias("reason"), "extracted_at")
            .where("reason IS NOT NULL")
            .join(
                self.read().join(objects_df, OBJECT_KEY, "left_semi"),
                OBJECT_KEY,
                "left_anti",
            )
        )
