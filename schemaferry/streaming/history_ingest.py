"""Ingest and deduplicate history rows from tools with at-least-once delivery."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from schemaferry.functions.history_rows import row_digest
from schemaferry.sources.appends import isolated_append_options
from schemaferry.sources.folders import Folder
from schemaferry.sources.history_table import HistoryTable
from schemaferry.streaming.runner import start_stream
from schemaferry.workspace import materialize


@dataclass(frozen=True)
class HistoryIngest:
    """Appends each distinct row of a stream to ``history`` once, tracking progress under ``path``.

    Duplicates can arrive arbitrarily late, so streaming deduplication would need unbounded state.
    Instead, a narrow index table holds a digest of each stored row. It is updated from new history
    files before each batch, so stored text is read only once, regardless of which job wrote it,
    and replaying a batch after a restart is idempotent.
    """

    history: HistoryTable
    path: str

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start appending the stream to the history table."""
        return start_stream(
            stream_df.writeStream, self.append_new, self.path, trigger_interval
        )

    def append_new(self, batch_df: DataFrame) -> None:
        """Deduplicate a batch and append the rows not previously stored in the history table."""
        hashed_df = batch_df.withColumn("digest", row_digest())
        keys_df = materialize(hashed_df.select("digest", "pass_number"))
        pass_numbers = keys_df.agg(F.collect_set("pass_number")).first()[0]
        if not pass_numbers:
            return
        self.history.prepare_passes(pass_numbers)
        index_df = self._stored_digests().where(F.col("pass_number").isin(pass_numbers))
        existing_df = (
            index_df.join(keys_df, "digest", "left_semi").select("digest").distinct()
        )
        self.history.append(
            hashed_df.dropDuplicates(["digest"]).join(
                existing_df, "digest", "left_anti"
            )
        )

    def _stored_digests(self) -> DataFrame:
        """Update the digest index from any unindexed history files and return it."""
        spark = self.history.spark
        history_df = self.history.read()
        digests_dir, manifest_dir = (
            Folder(spark, self.path) / name for name in ("digests", "files")
        )
        for directory in (digests_dir, manifest_dir):
            directory.create()
        index_cols = [row_digest().alias("digest"), "pass_number"]
        indexed_files = {
            row.name
            for row in spark.read.schema("name STRING")
            .parquet(manifest_dir.path)
            .collect()
        }
        if (
            new_files := {file.rpartition("/")[2] for file in history_df.inputFiles()}
            - indexed_files
        ):
            unindexed_df = history_df.where(
                F.col("_metadata.file_name").isin(*new_files)
            )
            writer = unindexed_df.select(index_cols).write.options(
                **isolated_append_options()
            )
            writer.parquet(digests_dir.path, mode="append", partitionBy="pass_number")
            manifest_df = spark.createDataFrame(
                pa.table({"name": sorted(new_files)})
            ).coalesce(1)
            manifest_df.write.options(**isolated_append_options()).parquet(
                manifest_dir.path, mode="append"
            )
        return spark.read.schema(history_df.select(index_cols).schema).parquet(
            digests_dir.path
        )
