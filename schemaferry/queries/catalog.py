"""Queries for the source catalog inventory and migration coverage."""

from pyspark.sql import DataFrame, SparkSession

from schemaferry.model import OBJECT_KEY
from schemaferry.operators import coverage, inventory, owners, scope
from schemaferry.sources.snapshot import Snapshot


def list_databases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source databases, excluding users, numbered in name order."""
    return inventory.number_databases(Snapshot(spark, data_dir).databases)


def catalog_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extractable objects in every database, before exclusions."""
    snapshot = Snapshot(spark, data_dir)
    return inventory.build_inventory(snapshot.databases, snapshot.dictionary)


def inventory_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count objects by type for every database and user, including empty ones."""
    snapshot = Snapshot(spark, data_dir)
    return inventory.count_objects_by_type(snapshot.databases, snapshot.dictionary)


def owner_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up extractable objects by owner across the hierarchy of databases and users."""
    snapshot = Snapshot(spark, data_dir)
    return owners.roll_up_by_owner(snapshot.databases, snapshot.dictionary)


def target_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects whose names would collide in the target."""
    return inventory.find_name_collisions(catalog_inventory(spark, data_dir))


def first_pass_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects a first pass would request: the inventory minus exclusions."""
    snapshot = Snapshot(spark, data_dir)
    objects = scope.get_full_scope(
        snapshot.databases, snapshot.dictionary, snapshot.exclude_list
    )
    return objects.select(OBJECT_KEY)


def scope_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each dictionary object as in or out of first-pass scope, with any exclusion reason."""
    snapshot = Snapshot(spark, data_dir)
    return scope.classify_scope(
        snapshot.databases, snapshot.dictionary, snapshot.exclude_list
    )


def extraction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many in-scope objects in each database have a stored definition."""
    history = Snapshot(spark, data_dir).history
    return coverage.compute_coverage_by_database(
        first_pass_scope(spark, data_dir), history
    )


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects that were never extracted, or were altered or dropped since extraction."""
    snapshot = Snapshot(spark, data_dir)
    return coverage.detect_catalog_drift(snapshot.dictionary, snapshot.history)


def stale_deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects in each target catalog that have since been altered or dropped in the source."""
    snapshot = Snapshot(spark, data_dir)
    return coverage.find_stale_deployments(snapshot.dictionary, snapshot.history)
