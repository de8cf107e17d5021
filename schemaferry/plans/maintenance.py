"""History table maintenance: compaction, archiving and auditing.

Compaction and archiving require exclusive write access to the history. These jobs never delete
files. They move superseded files out of the table's folder and return the new location.
"""

import math
from dataclasses import dataclass
from datetime import datetime
from itertools import accumulate

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemaferry.functions.history_rows import failed
from schemaferry.functions.names import map_value
from schemaferry.model import HISTORY_COLUMNS, HISTORY_SCHEMA, OBJECT_KEY
from schemaferry.operators.audit import REPEATED, audit_rows, mark_resolved
from schemaferry.sources.appends import insert_into
from schemaferry.sources.folders import VersionedOutput
from schemaferry.sources.history_table import HistoryTable
from schemaferry.sources.table_folders import TableFolders
from schemaferry.workspace import materialize, release

_COMPLETED_MOVES = "schemaferry.completed_moves"

# Small tables are compacted into smaller files, down to this size, to preserve parallelism.
_MIN_FILE_BYTES = 16 * 2**20


@dataclass(frozen=True)
class CompactionResult:
    """Data file counts before and after compaction, and the location of any superseded files."""

    files_before: int
    files_after: int
    retired_folder: str | None


def compact(
    history: HistoryTable, target_file_bytes: int = 256 * 2**20
) -> CompactionResult:
    """Rewrite pass partitions, or an unpartitioned table, with too many files for their size.

    Each output file is written by its own task, regardless of skew between passes. Rows in a file
    are sorted by process and timestamp, so filters on those columns can skip row groups.
    """
    folders = _get_table_folders(history)
    aggregations = [
        F.count("*").alias("files"),
        F.sum("file_size").alias("size"),
        F.max("is_away"),
    ]
    partition_stats = folders.files().groupBy("part").agg(*aggregations).collect()
    files_before = sum(stats.files for stats in partition_stats)
    cores = history.spark.sparkContext.defaultParallelism
    bytes_per_core = sum(stats.size for stats in partition_stats) / cores
    file_bytes = min(target_file_bytes, max(bytes_per_core, _MIN_FILE_BYTES))
    target_file_counts = {
        partition: target_count
        for partition, file_count, size, is_relocated in partition_stats
        if (target_count := min(file_count, math.ceil(size / file_bytes))) < file_count
        or is_relocated
    }
    if not target_file_counts:
        return CompactionResult(files_before, files_before, None)
    repartitioned = _repartition_into_files(
        history.read(), folders.part, target_file_counts
    )
    retired_folder = folders.replace(target_file_counts, repartitioned)
    return CompactionResult(
        files_before, len(history.read().inputFiles()), retired_folder
    )


def _repartition_into_files(
    df: DataFrame, partition_col: Column, file_counts: dict[int, int]
) -> DataFrame:
    """Repartition the given table partitions into one sorted Spark partition per output file."""
    first_file_ids = dict(zip(file_counts, accumulate(file_counts.values(), initial=0)))
    # Hashing the input split spreads even duplicate rows, and is deterministic across retries.
    row_hash = F.xxhash64(
        "_metadata.file_path", "_metadata.file_block_start", *OBJECT_KEY, "timestamp"
    )
    file_id = map_value(partition_col, first_file_ids) + F.pmod(
        row_hash, map_value(partition_col, file_counts)
    )
    return (
        df.where(partition_col.isin(*file_counts))
        .select(*HISTORY_COLUMNS, file_id.cast("int").alias("file"))
        .repartitionById(sum(file_counts.values()), "file")
        .sortWithinPartitions("pass_number", "process", "timestamp")
        .drop("file")
    )


class Archive:
    """The ``<history>_archive`` table, partitioned by ``move``, the ID of the archiving run.

    A move copies rows here, removes them from the history, then records its completion in a table
    property. An interrupted move resumes with the same ID and copies only the remaining rows, so
    none are lost or duplicated.
    """

    def __init__(self, history: HistoryTable):
        self._history = history
        self._spark = history.spark
        self._name = str(history.name.sibling("archive"))

    def read(self) -> DataFrame:
        """Return the archived rows."""
        return self._spark.table(self._name).select(HISTORY_COLUMNS)

    def take_resolved_failures(self, before: datetime) -> str | None:
        """Archive old failures followed by a success; return the folder of any superseded files."""
        folders = _get_table_folders(self._history)
        move_id = self._next_move()
        history_df = self._history.read()
        is_old_failure = failed() & (F.col("timestamp") < F.lit(before))
        # Join only the failures to avoid shuffling the other rows, which hold the DDL text.
        old_failures = materialize(
            mark_resolved(history_df.where(is_old_failure), history_df)
        )
        to_archive = old_failures.where("is_resolved").drop("is_resolved")
        relocated_partitions = folders.files().where("is_away").select("part")
        partitions = (
            relocated_partitions.union(to_archive.select(folders.part))
            .agg(F.collect_set("part"))
            .first()[0]
        )

        retired_folder = None
        if partitions:
            archived = (
                self._spark.table(self._name)
                .where(F.col("move") == move_id)
                .drop("move")
            )
            pending = (
                to_archive if archived.isEmpty() else to_archive.exceptAll(archived)
            )
            insert_into(self._name, pending, move=move_id)
            unresolved = old_failures.where("NOT is_resolved").drop("is_resolved")
            retained = history_df.where(~is_old_failure.eqNullSafe(True)).unionByName(
                unresolved
            )
            retired_folder = folders.replace(
                partitions, retained.where(folders.part.isin(partitions))
            )
        release(old_failures)
        completion_property = f"'{_COMPLETED_MOVES}' = {move_id}"
        self._spark.sql(
            f"ALTER TABLE {self._name} SET TBLPROPERTIES ({completion_property})"
        )
        return retired_folder

    def _next_move(self) -> int:
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name} ({HISTORY_SCHEMA.toDDL()}, move INT) "
            f"USING {self._history.table_format} PARTITIONED BY (move)"
        )
        self._spark.catalog.refreshTable(self._name)
        properties = dict(self._spark.sql(f"SHOW TBLPROPERTIES {self._name}").collect())
        move_id = int(properties.get(_COMPLETED_MOVES, 0)) + 1
        # Add the partition first to expose files an interrupted move wrote but never registered.
        self._spark.sql(
            f"ALTER TABLE {self._name} ADD IF NOT EXISTS PARTITION (move = {move_id})"
        )
        return move_id


@dataclass(frozen=True)
class AuditResult:
    """The quarantined and clean rows written by an audit."""

    quarantine: DataFrame
    clean: DataFrame


def audit(history: DataFrame, path: str) -> AuditResult:
    """Publish quarantined rows and a clean history as a new version under ``path``.

    The clean history holds the valid rows, deduplicated. Otherwise valid duplicates appear in both.
    """
    spark = history.sparkSession
    audited = audit_rows(history).persist(StorageLevel.DISK_ONLY)
    problem = F.col("problem")
    outputs = {
        "quarantine": audited.where(problem.isNotNull()),
        "clean": audited.where(problem.isNull() | (problem == REPEATED)).select(
            HISTORY_COLUMNS
        ),
    }
    try:
        with VersionedOutput(spark, path).publish() as version_dir:
            for name, df in outputs.items():
                df.write.parquet((version_dir / name).path)
    finally:
        audited.unpersist()
    return AuditResult(
        **{
            name: spark.read.schema(df.schema).parquet((version_dir / name).path)
            for name, df in outputs.items()
        }
    )


def _get_table_folders(history: HistoryTable) -> TableFolders:
    if folders := history.folders():
        return folders
    raise ValueError(
        f"{history.name} is not a table of plain files, unpartitioned or partitioned by pass; "
        "use the maintenance commands of its own format"
    )
