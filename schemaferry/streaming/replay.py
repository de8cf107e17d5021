"""Replay stored data through a streaming job in batches, for backfills or testing.

Batches are not ordered by event time, so much of the data arrives late.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from schemaferry.sources.folders import Folder
from schemaferry.sources.list_files import write_list_lines
from schemaferry.streaming.runner import read_parquet_stream
from schemaferry.workspace import create_scratch_folder


def replay_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    start_query: Callable[[DataFrame], StreamingQuery],
    deliveries: int = 3,
) -> None:
    """Replay all rows of a Parquet table as a stream passed to ``start_query``.

    Rows are split into ``deliveries`` batches. The query restarts from its checkpoint for each.
    """
    scratch_dir = create_scratch_folder(spark)
    delivery_id = F.pmod(F.monotonically_increasing_id(), deliveries)
    batched_df = (
        spark.read.schema(schema).parquet(path).withColumn("delivery", delivery_id)
    )
    batched_df.write.partitionBy("delivery").parquet((scratch_dir / "waiting").path)
    _replay_deliveries(
        scratch_dir,
        lambda input_path: start_query(read_parquet_stream(spark, input_path, schema)),
    )


def replay_lists(
    lines_df: DataFrame,
    start_query: Callable[[str], StreamingQuery],
    deliveries: int = 2,
) -> None:
    """Replay (list_file, line_no, line) rows as whole files in the query's input directory."""
    scratch_dir = create_scratch_folder(lines_df.sparkSession)
    batched_df = lines_df.withColumn(
        "delivery", F.pmod(F.xxhash64("list_file"), deliveries)
    )
    write_list_lines(
        batched_df, (scratch_dir / "waiting").path, subfolders=["delivery"]
    )
    _replay_deliveries(scratch_dir, start_query)


def _replay_deliveries(
    scratch_dir: Folder, start_query: Callable[[str], StreamingQuery]
) -> None:
    staging_dir = scratch_dir / "waiting"
    input_dir = scratch_dir / "inbox"
    input_dir.create()
    for name in staging_dir.children():
        if name.startswith("delivery="):
            (staging_dir / name).move_to(input_dir / name)
            start_query(input_dir.path).awaitTermination()
