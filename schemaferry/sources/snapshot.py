"""A migration snapshot stored as Parquet tables in one directory, for offline reports and dry runs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from schemaferry import model
from schemaferry.sources.recorded import RecordedDefinitions
from schemaferry.sources.warehouse import DefinitionSource, Warehouse


@dataclass(frozen=True)
class Snapshot:
    """Reads each table from ``<folder>/<table>.parquet``, which may be a file or a directory."""

    spark: SparkSession
    folder: str

    @property
    def databases(self) -> DataFrame:
        """The source's databases and users."""
        return self._read("source_databases", model.DATABASES_SCHEMA)

    @property
    def dictionary(self) -> DataFrame:
        """The source's data dictionary, which lists its objects."""
        return self._read("source_objects", model.DICTIONARY_SCHEMA)

    @property
    def replies(self) -> DataFrame:
        """The source's recorded replies to definition requests, per attempt."""
        return self._read("source_replies", model.REPLIES_SCHEMA)

    @property
    def include_list(self) -> DataFrame:
        """The entries that include objects in a selective run."""
        return self._read("include_list", model.LIST_SCHEMA)

    @property
    def exclude_list(self) -> DataFrame:
        """The entries that exclude objects from the migration."""
        return self._read("exclude_list", model.LIST_SCHEMA)

    @property
    def list_lines(self) -> DataFrame:
        """Additional include lists, stored as raw CSV lines."""
        return self._read("list_lines", model.LIST_LINES_SCHEMA)

    @property
    def history(self) -> DataFrame:
        """The log of every extraction, conversion and apply."""
        return self._read("migration_history", model.HISTORY_SCHEMA)

    @property
    def dictionary_path(self) -> str:
        """The path to the data dictionary, for streaming reads."""
        return self._path("source_objects")

    @property
    def history_path(self) -> str:
        """The path to the history, for streaming reads."""
        return self._path("migration_history")

    def warehouse(
        self,
        source_factory: Callable[[DataFrame], DefinitionSource] = RecordedDefinitions,
    ) -> Warehouse:
        """Return a ``Warehouse`` backed by this snapshot."""
        return Warehouse(self.databases, self.dictionary, source_factory(self.replies))

    def save(
        self,
        warehouse: Warehouse,
        history_df: DataFrame,
        include_df: DataFrame,
        exclude_df: DataFrame,
    ) -> None:
        """Write the tables that reports need. An extraction dry run also requires ``replies``."""
        tables = {
            "source_databases": warehouse.databases,
            "source_objects": warehouse.dictionary,
            "migration_history": history_df,
            "include_list": include_df,
            "exclude_list": exclude_df,
        }
        for table, df in tables.items():
            df.write.parquet(self._path(table))

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"
