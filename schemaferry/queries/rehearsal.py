"""An isolated sandbox for running write jobs against a snapshot."""

import atexit
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from schemaferry.plans.extraction import Extraction
from schemaferry.sources.history_table import HistoryTable
from schemaferry.sources.list_files import write_list
from schemaferry.sources.recorded import RecordedDefinitions
from schemaferry.sources.snapshot import Snapshot
from schemaferry.sources.warehouse import DefinitionSource
from schemaferry.workspace import unique_name, allocate_work_folder

# Simulated runs use a fixed start time so that their results are comparable.
SIMULATION_START = datetime(2024, 7, 1, tzinfo=UTC)


def make_hourly_clock(start: datetime = SIMULATION_START) -> Callable[[], datetime]:
    """Create a clock that first returns ``start``, then advances one hour per call."""
    hours = count()
    return lambda: start + timedelta(hours=next(hours))


class Rehearsal:
    """A sandbox with a snapshot, a temporary folder and a history table that is created lazily.

    The folder and the table are deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.snapshot = Snapshot(spark, data_dir)
        self.folder = allocate_work_folder(spark, "rehearsal")
        self.history = HistoryTable(
            spark,
            f"{unique_name('rehearsal')}.history",
            database_location=self.path("database"),
        )
        atexit.register(_drop_temp_database, spark, self.history.name.database)

    def path(self, name: str) -> str:
        """Return a path inside the sandbox folder."""
        return (self.folder / name).path

    def with_saved_history(self) -> "Rehearsal":
        """Seed the history table with the snapshot's history rows."""
        self.history.append(self.snapshot.history)
        return self

    def include_file(self) -> str:
        """Write the snapshot's include list as CSV and return its path."""
        write_list(self.snapshot.include_list, self.path("include_list"))
        return self.path("include_list")

    def exclude_file(self) -> str:
        """Write the snapshot's exclude list as CSV and return its path."""
        write_list(self.snapshot.exclude_list, self.path("exclude_list"))
        return self.path("exclude_list")

    def extraction(
        self,
        source_factory: Callable[[DataFrame], DefinitionSource] = RecordedDefinitions,
    ) -> Extraction:
        """Build an extraction job that reads the snapshot and writes to the sandbox history."""
        return Extraction(
            self.snapshot.warehouse(source_factory),
            self.history,
            clock=make_hourly_clock(),
        )


def _drop_temp_database(spark: SparkSession, database: str) -> None:
    if SparkSession.getActiveSession() is spark:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
