"""Rebuild a column-level catalog from the stored table definitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schemaferry.functions import table_ddl
from schemaferry.functions.sql_text import limit_nesting
from schemaferry.model import NAME_KEY, OBJECT_KEY
from schemaferry.operators.groups import label_components
from schemaferry.workspace import materialize


def table_texts(definitions: DataFrame) -> DataFrame:
    """Return table definitions with a ``ddl`` column preprocessed for the ``table_ddl`` parsers."""
    tables = definitions.where(F.col("object_type") == "table")
    return tables.withColumn("ddl", limit_nesting(F.col("ddl_output")))


def table_columns(definitions: DataFrame) -> DataFrame:
    """Return each column's 1-based ``position``, ``column_name``, ``data_type``, ``not_null``."""
    declaration = F.col("item")
    return _extract_column_declarations(definitions).select(
        *NAME_KEY,
        (F.col("index") + 1).alias("position"),
        table_ddl.column_name(declaration).alias("column_name"),
        table_ddl.column_type(declaration).alias("data_type"),
        table_ddl.is_not_null(declaration).alias("not_null"),
    )


def summarize_type_usage(definitions: DataFrame) -> DataFrame:
    """Count the columns, tables and databases that use each data type."""
    return (
        _extract_column_declarations(definitions)
        .withColumn("data_type", table_ddl.column_type(F.col("item")))
        .groupBy(*OBJECT_KEY, "data_type")
        .agg(F.count("data_type").alias("columns"))
        .where("columns > 0")
        .groupBy("data_type", "db")
        .agg(F.sum("columns").alias("columns"), F.count("*").alias("tables"))
        .groupBy("data_type")
        .agg(
            F.substring_index("data_type", "(", 1).alias("base_type"),
            F.sum("columns").alias("column_count"),
            F.sum("tables").alias("table_count"),
            F.count("*").alias("database_count"),
        )
    )


def detect_schema_changes(ddl_pairs: DataFrame) -> DataFrame:
    """Find columns added, dropped or retyped between ``first_text`` and ``current_text``.

    Untyped columns are ignored. If either DDL has no columns, for example because it was
    truncated, the table is skipped rather than reported as entirely changed.
    """
    old, new = F.col("old"), F.col("new")
    changed_tables = (
        ddl_pairs.where("object_type = 'table' AND first_text <> current_text")
        .withColumns(
            {
                name: limit_nesting(F.col(name))
                for name in ("first_text", "current_text")
            }
        )
        .select(
            *NAME_KEY,
            _parse_typed_columns(F.col("first_text")).alias("old"),
            _parse_typed_columns(F.col("current_text")).alias("new"),
        )
    )
    columns_to_compare = F.when(
        (F.size(old) > 0) & (F.size(new) > 0), F.concat(old, new)
    )
    is_old = F.col("index") < F.col("old_count")
    change_type = (
        F.when(F.col("old_type").isNull(), "added")
        .when(F.col("new_type").isNull(), "dropped")
        .otherwise("retyped")
    )

    def first_type(condition: Column) -> Column:
        return F.min_by("column.type", F.when(condition, F.col("index")))

    return (
        changed_tables.select(
            *NAME_KEY,
            F.size(old).alias("old_count"),
            F.posexplode(columns_to_compare).alias("index", "column"),
        )
        .groupBy(*NAME_KEY, F.col("column.name").alias("column_name"))
        .agg(
            first_type(is_old).alias("old_type"), first_type(~is_old).alias("new_type")
        )
        .where("old_type IS DISTINCT FROM new_type")
        .select(
            *NAME_KEY,
            "column_name",
            change_type.alias("change"),
            "old_type",
            "new_type",
        )
    )


def find_duplicate_layouts(definitions: DataFrame) -> DataFrame:
    """Find tables that have the same column names and types, in order, as another table.

    Each row includes the group's first table by name, as ``first_db`` and ``first_object``,
    and the ``group_size``. Layouts are compared by their SHA-256 digests.
    """
    digest = F.when(F.size("columns") > 0, F.sha2(F.to_json("columns"), 256))
    layouts = materialize(
        table_texts(definitions)
        .withColumn("columns", _parse_columns(F.col("ddl")))
        .select(*NAME_KEY, digest.alias("component"))
    )
    return (
        label_components(layouts)
        .where("group_size > 1")
        .withColumnsRenamed({"group_db": "first_db", "group_object": "first_object"})
    )


def extract_physical_design(definitions: DataFrame) -> DataFrame:
    """Extract table properties the target lacks: table modifiers, primary index, partitioning."""
    ddl = F.col("ddl")
    return table_texts(definitions).select(
        *NAME_KEY,
        table_ddl.has_table_modifier(ddl, "SET").alias("is_set"),
        table_ddl.has_table_modifier(ddl, "TEMPORARY").alias("is_temporary"),
        table_ddl.primary_index_columns(ddl).alias("index_columns"),
        table_ddl.has_unique_primary_index(ddl).alias("index_unique"),
        table_ddl.is_partitioned(ddl).alias("is_partitioned"),
    )


def _extract_column_declarations(definitions: DataFrame) -> DataFrame:
    declarations = F.posexplode(table_ddl.column_items(F.col("ddl"))).alias(
        "index", "item"
    )
    return table_texts(definitions).select(*OBJECT_KEY, declarations)


def _parse_columns(ddl: Column) -> Column:
    return F.transform(
        table_ddl.column_items(ddl),
        lambda item: F.struct(
            table_ddl.column_name(item).alias("name"),
            table_ddl.column_type(item).alias("type"),
        ),
    )


def _parse_typed_columns(ddl: Column) -> Column:
    return F.filter(_parse_columns(ddl), lambda column: column["type"].isNotNull())
