"""Exports from the history: SQL scripts, a retry list and a table of current definitions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from schemaferry.functions.names import safe_folder_name, map_value
from schemaferry.model import HISTORY_SCHEMA, NAME_KEY, OBJECT_KEY
from schemaferry.operators import renaming
from schemaferry.operators.definitions import newest_sighting, sightings
from schemaferry.operators.lists import to_list_entries
from schemaferry.operators.ordering import with_exclusive_running_totals
from schemaferry.operators.references import fold_names
from schemaferry.operators.status import get_unresolved_failures
from schemaferry.sources.folders import RAW_LOCAL_FS_OPTIONS, VersionedOutput, Folder
from schemaferry.sources.list_files import write_list
from schemaferry.sources.merged_table import MergedTable
from schemaferry.sources.text_files import write_text_files
from schemaferry.workspace import materialize, get_shuffle_partitions

# Order of object types within a script: likely dependencies come first.
SCRIPT_ORDER = ["table", "udf", "view", "macro", "procedure"]
SCRIPT_SEPARATOR = "\n\n"
_SCRIPT_SORT_KEY = ["rank", "object", "object_type"]

# Each task commits its own files. This is safe because a version is only visible once published.
_COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


@dataclass(frozen=True)
class ScriptExport:
    """One SQL script per database, and an index of each object's position in its script.

    A script consists of the files in ``<scripts_folder>/db=<folder>``, ordered by part number.
    A new export replaces the previous one in full, and only once it is complete.
    """

    spark: SparkSession
    path: str

    def write(self, definitions: DataFrame) -> None:
        """Export the definitions. A large database's script is written by multiple tasks."""
        ranks = {object_type: rank for rank, object_type in enumerate(SCRIPT_ORDER)}
        rank = F.coalesce(map_value(F.col("object_type"), ranks), F.lit(len(ranks)))
        entries = materialize(
            definitions.select(
                *OBJECT_KEY,
                "ddl_output",
                rank.alias("rank"),
                safe_folder_name(F.col("db")).alias("folder"),
                F.octet_length("ddl_output").cast("long").alias("byte_length"),
            )
        )
        scripts = (
            entries.withColumn("db", F.col("folder"))
            .repartitionByRange(
                get_shuffle_partitions(self.spark), "db", *_SCRIPT_SORT_KEY
            )
            .sortWithinPartitions("db", *_SCRIPT_SORT_KEY)
            .select("db", "ddl_output")
        )
        with VersionedOutput(self.spark, self.path).publish() as version_dir:
            _build_script_index(entries).write.parquet((version_dir / "index").path)
            _write_scripts(scripts, version_dir / "scripts")

    @property
    def scripts_folder(self) -> str:
        """The path to the current export's scripts."""
        return (VersionedOutput(self.spark, self.path).current() / "scripts").path

    def index(self) -> DataFrame:
        """Return each object's ``folder``, ``position``, ``byte_offset`` and ``byte_length``."""
        return self.spark.read.parquet(
            (VersionedOutput(self.spark, self.path).current() / "index").path
        )


def _write_scripts(scripts: DataFrame, folder: Folder) -> None:
    """Write each sorted range partition of (db, ddl_output) as one part file per database."""
    if folder.mounted_path():
        part_path = F.format_string("db=%s/part-%05d.txt", "db", F.spark_partition_id())
        write_text_files(
            scripts, folder.path, part_path, F.col("ddl_output"), SCRIPT_SEPARATOR
        )
    else:
        writer = scripts.write.options(
            **RAW_LOCAL_FS_OPTIONS, **_COMMITTER_V2_OPTIONS
        ).partitionBy("db")
        writer.text(folder.path, lineSep=SCRIPT_SEPARATOR)


def _build_script_index(entries: DataFrame) -> DataFrame:
    with_offsets = with_exclusive_running_totals(
        entries.drop("ddl_output"),
        ["db"],
        _SCRIPT_SORT_KEY,
        earlier=F.lit(1),
        byte_offset=F.col("byte_length") + len(SCRIPT_SEPARATOR),
    )
    position = (F.col("earlier") + 1).alias("position")
    return with_offsets.select(
        *OBJECT_KEY, position, "byte_offset", "byte_length", "folder"
    )


def export_retry_list(history: DataFrame, path: str) -> None:
    """Write unresolved extraction failures to a new folder, as a selective run's include list.

    Re-runs only cover the last numbered pass, so this is how failures from selective runs are
    retried.
    """
    write_list(to_list_entries(get_unresolved_failures(history)), path)


class DefinitionsTable:
    """The current definition of every object, updated incrementally from history batches.

    Jobs that need definitions can read this table instead of aggregating the full history.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType(
            [HISTORY_SCHEMA[column] for column in [*OBJECT_KEY, "ddl_output"]]
        )
        schema.add("extracted_at", TimestampType())
        self._table = MergedTable(spark, path, schema, newest_sighting)

    def merge(self, history_batch: DataFrame) -> None:
        """Upsert a batch, ignoring failures and empty DDL. Batches may arrive in any order."""
        self._table.merge(sightings(history_batch))

    def read(self) -> DataFrame:
        """Return the same rows as ``get_current_definitions`` over all merged batches."""
        return self._table.read()


def export_renamed(history: DataFrame, path: str) -> DataFrame:
    """Publish the source-to-target mapping ``names`` and the rewritten ``definitions``.

    Both are Parquet tables in a single new version under ``path``. Returns ``definitions``.
    """
    spark = history.sparkSession
    definitions = fold_names(sightings(history))
    name_mapping = renaming.assign_unique_target_names(
        definitions.select(NAME_KEY).distinct()
    )
    rewritten = renaming.rewrite_references(
        newest_sighting(definitions, NAME_KEY), name_mapping
    )
    with VersionedOutput(spark, path).publish() as version_dir:
        name_mapping.write.parquet((version_dir / "names").path)
        rewritten.write.parquet((version_dir / "definitions").path)
    return spark.read.schema(rewritten.schema).parquet(
        (version_dir / "definitions").path
    )
