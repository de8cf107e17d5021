"""The migration history: an append-only catalog table with one row per object and run."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from schemaferry.functions.history_rows import failed, in_process, result_from_error
from schemaferry.model import HISTORY_COLUMNS, HISTORY_SCHEMA
from schemaferry.sources.appends import insert_into
from schemaferry.sources.relations import empty_relation
from schemaferry.sources.table_folders import TableFolders
from schemaferry.sources.table_names import TableName, sql_literal


@dataclass(frozen=True)
class RunMetadata:
    """Metadata shared by all history rows of a run."""

    process: str
    pass_number: int
    started_at: datetime
    catalog: str = ""

    def history_rows(self, results_df: DataFrame) -> DataFrame:
        """Add run metadata and ``result`` to rows with ``ddl_output`` and ``error_message``."""
        return results_df.withColumns(
            {
                "pass_number": F.lit(self.pass_number),
                "process": F.lit(self.process),
                "catalog": F.lit(self.catalog),
                "timestamp": F.lit(self.started_at),
                "result": result_from_error(F.col("error_message")),
            }
        )


@dataclass(frozen=True)
class RunReport:
    """Counts of objects, failures and truncated definitions for a logged run."""

    run: RunMetadata
    objects: int
    failures: int
    cut_texts: int = 0

    def __str__(self) -> str:
        title = f"{self.run.process} pass {self.run.pass_number}"
        truncation_note = (
            f", {self.cut_texts} stored with only their first reply row"
            if self.cut_texts
            else ""
        )
        return (
            f"{title}: {self.objects} objects, {self.failures} failed{truncation_note}"
        )


class HistoryTable:
    """Reads and writes the history table. Concurrent writers are not supported.

    A new table is partitioned by pass, so that a rerun scans only the previous pass. An existing
    table keeps its partitioning, column order and format. A new database is created at
    ``database_location`` if given, otherwise in the session's warehouse directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        table_format: str = "parquet",
        database_location: str | None = None,
    ):
        self.spark = spark
        self.name = TableName.parse(name)
        self.table_format = table_format
        self.database_location = database_location

    def exists(self) -> bool:
        """Return True if the table exists, or False if it or its database is missing."""
        return self.spark.catalog.tableExists(str(self.name))

    def create(self) -> None:
        """Create the database and the table if they do not exist."""
        if self.exists():
            return
        location_clause = (
            f"LOCATION {sql_literal(self.database_location)}"
            if self.database_location
            else ""
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name.database} {location_clause}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({HISTORY_SCHEMA.toDDL()}) "
            f"USING {self.table_format} PARTITIONED BY (pass_number)"
        )

    def read(self) -> DataFrame:
        """Read all rows, including other sessions' writes. A missing table reads as empty."""
        if not self.exists():
            return empty_relation(self.spark, HISTORY_SCHEMA)
        self.spark.catalog.refreshTable(str(self.name))
        return self.spark.table(str(self.name)).select(HISTORY_COLUMNS)

    def rows_of(self, run: RunMetadata) -> DataFrame:
        """Return the stored history rows for ``run``."""
        return self.read().where(
            in_process(run.process)
            & (F.col("pass_number") == run.pass_number)
            & (F.col("catalog") == run.catalog)
            & (F.col("timestamp") == F.lit(run.started_at))
        )

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name. Reject the whole batch if a column is missing."""
        df = _select_history_columns(df)
        self.create()
        insert_into(str(self.name), df)

    def log(self, run: RunMetadata, results_df: DataFrame) -> RunReport:
        """Append a run's results, collecting metrics during the write to avoid recomputation."""
        observation = Observation()
        is_truncated = (
            F.col("unread_rows") > 0
            if "unread_rows" in results_df.columns
            else F.lit(False)
        )
        observed_df = run.history_rows(results_df).observe(
            observation,
            F.count("*").alias("objects"),
            F.count_if(failed()).alias("failures"),
            F.count_if(is_truncated).alias("cut_texts"),
        )
        is_partitioned_by_pass = self.prepare_passes([run.pass_number])
        partition_spec = (
            {"pass_number": run.pass_number} if is_partitioned_by_pass else {}
        )
        insert_into(
            str(self.name), _select_history_columns(observed_df), **partition_spec
        )
        return RunReport(run, **observation.get)

    def log_in_parts(self, run: RunMetadata, batches: Iterable[DataFrame]) -> RunReport:
        """Append each batch as it arrives, so that an interrupted run keeps its progress."""
        reports = (self.log(run, batch_df) for batch_df in batches)
        counts = [
            (report.objects, report.failures, report.cut_texts) for report in reports
        ]
        return RunReport(run, *map(sum, zip(*counts)))

    def prepare_passes(self, pass_numbers: Iterable[int]) -> bool:
        """Prepare the table for the given passes and return whether it is partitioned by pass."""
        self.create()
        folders = self.folders()
        if is_partitioned_by_pass := bool(folders and folders.is_by_pass):
            folders.register(pass_numbers)
        return is_partitioned_by_pass

    def folders(self) -> TableFolders | None:
        """Return the existing table's folders, or None if its layout is unsupported.

        The table must use plain files and be either unpartitioned or partitioned by pass.
        """
        return TableFolders.of(self.spark, self.name)

    def note(self, key: str) -> str | None:
        """Return a table property, or None if it is not set. The table must exist."""
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()).get(
            key
        )

    def set_note(self, key: str, value: str) -> None:
        self.create()
        property_sql = f"{sql_literal(key)} = {sql_literal(value)}"
        self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ({property_sql})")


def _select_history_columns(df: DataFrame) -> DataFrame:
    if missing_columns := [
        column for column in HISTORY_COLUMNS if column not in df.columns
    ]:
        raise ValueError(f"the batch lacks the history columns {missing_columns}")
    return df.select(HISTORY_COLUMNS)
