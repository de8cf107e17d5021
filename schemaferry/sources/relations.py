"""Helpers for DataFrames that are not backed by a data source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty_relation(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a typed DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).where(F.lit(False)).select(null_cols)
