"""Manage scratch folders on shared storage and materialize DataFrames to truncate lineage."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from schemaferry.sources.folders import Folder, ManagedFolder

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_tables: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()
_scope: ContextVar[list[DataFrame]] = ContextVar("scratch_scope")


def get_shared_root(spark: SparkSession) -> str:
    """Return the root path shared by all executors. Only local sessions have a default."""
    sc = spark.sparkContext
    root = spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="schemaferry-"))
    return sc.getCheckpointDir()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions.

    Passing this count explicitly prevents Spark from coalescing small partitions, which matters
    for stages whose compute cost is not reflected in their data size.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def unique_name(purpose: str) -> str:
    """Generate a name that is unique across runs and valid for a folder or database."""
    return f"schemaferry_{purpose}_{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Return a new folder on shared storage that is removed when the application exits."""
    folder = ManagedFolder(
        spark, f"{get_shared_root(spark).rstrip('/')}/{unique_name('scratch')}"
    )
    folder.remove_at_exit()
    return folder


def allocate_work_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a path that does not exist yet, inside a dedicated scratch folder."""
    return create_scratch_folder(spark) / purpose


def materialize(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``frame`` to a scratch folder and read it back.

    The result survives executor loss. Unlike a checkpoint, it is columnar and has accurate size
    statistics, so size estimation errors do not compound in iterative jobs.
    """
    spark = frame.sparkSession
    folder = create_scratch_folder(spark)
    frame.write.parquet(folder.path, mode="append", partitionBy=list(partition_by))
    materialized_df = spark.read.schema(frame.schema).parquet(folder.path)
    _scratch_tables[materialized_df] = folder
    _scope.get([]).append(materialized_df)
    return materialized_df


def release(*frames: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``, ignoring any others.

    DataFrames derived from a released DataFrame can no longer be computed.
    """
    for frame in frames:
        if folder := _scratch_tables.pop(frame, None):
            folder.remove()


def release_partition(frame: DataFrame, partition: str) -> None:
    """Delete one partition, such as ``day=3``, of a DataFrame returned by ``materialize``."""
    _scratch_tables[frame].remove_child(partition)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, release all DataFrames that the current thread materialized within the block."""
    token = _scope.set([])
    try:
        yield
    finally:
        release(*_scope.get())
        _scope.reset(token)


def materialize_counting(
    frame: DataFrame, partition_by: Sequence[str] = (), **conditions: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``frame`` and, in the same job, count the rows that meet each condition."""
    observation = Observation()
    count_exprs = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return (
        materialize(frame.observe(observation, *count_exprs), partition_by),
        observation.get,
    )
