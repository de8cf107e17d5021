"""Queries that analyze stored definitions and convert them for the target."""

from pyspark.sql import DataFrame, SparkSession

from schemaferry.operators import dialect, layouts, similarity
from schemaferry.operators.definitions import (
    get_current_definitions,
    get_first_and_current_definitions,
    estimate_size_quantiles,
)
from schemaferry.plans.deployment import stage_release, transpile
from schemaferry.plans.exports import export_renamed
from schemaferry.queries.rehearsal import Rehearsal, make_hourly_clock
from schemaferry.sources.snapshot import Snapshot
from schemaferry.workspace import allocate_work_folder


def table_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns and data types of every stored table definition."""
    return layouts.table_columns(_load_current_definitions(spark, data_dir))


def column_type_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize source data type usage to show which type mappings the conversion needs."""
    return layouts.summarize_type_usage(_load_current_definitions(spark, data_dir))


def table_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that changed between each table's first and latest extraction."""
    return layouts.detect_schema_changes(
        get_first_and_current_definitions(Snapshot(spark, data_dir).history)
    )


def duplicate_table_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables with identical schemas, which only need to be converted once."""
    return layouts.find_duplicate_layouts(_load_current_definitions(spark, data_dir))


def similar_table_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of tables with nearly identical sets of column names."""
    return similarity.find_similar_table_pairs(
        _load_current_definitions(spark, data_dir)
    )


def table_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster similar tables to identify copies whose schemas may have drifted."""
    return similarity.cluster_similar_tables(_load_current_definitions(spark, data_dir))


def table_physical_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's SET/MULTISET option, primary index and partitioning."""
    return layouts.extract_physical_design(_load_current_definitions(spark, data_dir))


def dialect_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each definition's uses of constructs specific to the source SQL dialect."""
    return dialect.count_dialect_features(_load_current_definitions(spark, data_dir))


def definition_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate definition size quantiles for each object type."""
    return estimate_size_quantiles(_load_current_definitions(spark, data_dir))


def transpile_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpile every stored definition to Spark SQL and return the logged history rows."""
    rehearsal = Rehearsal(spark, data_dir)
    transpile(
        rehearsal.history, clock=make_hourly_clock(), earlier=rehearsal.snapshot.history
    )
    return rehearsal.history.read()


def apply_definitions(
    spark: SparkSession, data_dir: str, catalog: str = "rehearsal"
) -> DataFrame:
    """Stage a release and return a log of each object's deployment wave or failure reason."""
    snapshot = Snapshot(spark, data_dir)
    path = allocate_work_folder(spark, "release").path
    return stage_release(
        snapshot.history, catalog, path, snapshot.databases, make_hourly_clock()
    )


def rename_for_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each object a unique target name and rewrite the definitions to use those names."""
    return export_renamed(
        Snapshot(spark, data_dir).history, allocate_work_folder(spark, "renamed").path
    )


def _load_current_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_definitions(Snapshot(spark, data_dir).history)
