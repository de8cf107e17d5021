"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from schemaferry.model import HISTORY_SCHEMA

START = datetime(2024, 3, 4, tzinfo=UTC)


def at(hours=0.0):
    return START + timedelta(hours=hours)


def logged(name="t", hours=0.0, **changes):
    """Build a history row, defaulting to a successful first extraction of table ``db.<name>``."""
    row = {
        "db": "db",
        "object": name,
        "object_type": "table",
        "ddl_output": "text",
        "error_message": None,
        "pass_number": 0,
        "process": "ddl_extraction",
        "catalog": "",
        "timestamp": at(hours),
        "result": "Success",
    }
    assert changes.keys() <= row.keys()
    return tuple({**row, **changes}.values())


def failure(name="t", hours=0.0, **changes):
    defaults = {"result": "Failure", "error_message": "refused", "ddl_output": ""}
    return logged(name, hours, **{**defaults, **changes})


def make_arrow_table(schema, rows):
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_history_df(spark, rows):
    return make_df(spark, HISTORY_SCHEMA, rows)


def write_parquet(path, schema, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def comparable(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, list | tuple):
        return tuple(map(comparable, value))
    return value


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset of plain tuples."""
    return Counter(
        map(comparable, rows.collect() if hasattr(rows, "collect") else rows)
    )


def run_sql(folder, sql):
    """Run a DuckDB query against a snapshot and return its column names and rows."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_path in Path(folder).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(result, folder, sql):
    columns, expected = run_sql(folder, sql)
    assert result.columns == columns

    def separate_floats(rows):
        """Return the rows with floats replaced by a placeholder, and an ordered list of those floats."""
        pairs = [
            (
                tuple(float if isinstance(value, float) else value for value in row),
                [value for value in row if isinstance(value, float)],
            )
            for row in map(comparable, rows)
        ]
        pairs.sort(key=lambda pair: repr(pair[0]))
        return Counter(exact for exact, _ in pairs), [
            x for _, floats in pairs for x in floats
        ]

    (rows, floats), (expected_rows, expected_floats) = separate_floats(
        result.collect()
    ), separate_floats(expected)
    assert rows == expected_rows
    assert floats == pytest.approx(expected_floats, rel=1e-9)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def force_multiple_partitions(spark):
    """Disable AQE partition coalescing so small inputs span multiple partitions, as large ones would."""
    return settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@contextmanager
def task_totals(spark):
    """Yield a dict that is populated on exit with the summed metrics of the block's tasks."""
    context = spark.sparkContext
    group_id = uuid4().hex
    totals = {}
    context.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield totals
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    totals.update(get_job_group_metrics(spark, group_id))


def get_job_group_metrics(spark, group_id):
    """Return the summed task metrics for a job group, such as a streaming query run."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages = [
        context.statusStore().lastStageAttempt(n)
        for n in stage_ids
        if tracker.getStageInfo(n)
    ]
    metrics = [
        "numCompleteTasks",
        "resultSize",
        "shuffleWriteRecords",
        "shuffleWriteBytes",
    ]
    return {
        metric: sum(getattr(stage, metric)() for stage in stages) for metric in metrics
    }


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
