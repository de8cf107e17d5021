"""Migration progress and throughput metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schemaferry.functions.history_rows import (
    failed,
    has_output,
    in_process,
    has_object_name,
    succeeded,
)
from schemaferry.functions.times import HOUR_MICROS, utc_day, utc_week
from schemaferry.model import APPLY, EXTRACTION, OBJECT_KEY, PROCESSES, TRANSPILE
from schemaferry.operators.definitions import sightings
from schemaferry.operators.ordering import compute_exact_percentiles
from schemaferry.operators.skew import join_skewed
from schemaferry.workspace import materialize

# Sketches of 2^14 registers have a standard error of 0.8 %.
_SKETCH_BITS = 14


def pass_summary(history: DataFrame) -> DataFrame:
    """Count runs, rows, objects and outcomes for each process and pass."""
    pass_key = ["process", "pass_number"]
    counts = {
        "row_count": F.count("*"),
        "successes": F.count_if(succeeded()),
        "failures": F.count_if(failed()),
        "empty_successes": F.count_if(succeeded() & ~has_output()),
    }
    # Two distinct counts in one aggregation would triple the rows before the shuffle.
    totals = (
        history.groupBy(*pass_key, "timestamp")
        .agg(*[count.alias(name) for name, count in counts.items()])
        .groupBy(pass_key)
        .agg(
            F.count("*").alias("runs"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
            *[F.sum(name).alias(name) for name in counts],
        )
    )
    object_counts = (
        history.where(has_object_name())
        .groupBy(pass_key)
        .agg(F.count_distinct(*OBJECT_KEY).alias("objects"))
    )
    return totals.join(object_counts, pass_key, "left").select(
        *pass_key,
        "runs",
        "first_at",
        "last_at",
        "row_count",
        F.zeroifnull("objects").alias("objects"),
        "successes",
        "failures",
        "empty_successes",
        (F.col("failures") / F.col("row_count")).alias("failure_rate"),
    )


def get_first_success_times(history: DataFrame) -> DataFrame:
    """Return each logged object's first success timestamp (or null), one column per process."""
    first_success_cols = [
        F.min(F.when(in_process(process) & succeeded(), F.col("timestamp"))).alias(
            process
        )
        for process in PROCESSES
    ]
    return history.where(has_object_name()).groupBy(OBJECT_KEY).agg(*first_success_cols)


def compute_funnel(history: DataFrame) -> DataFrame:
    """Count objects that passed each stage and all prior ones, by type, by database and overall."""
    extracted = F.col(EXTRACTION).isNotNull()
    transpiled = extracted & F.col(TRANSPILE).isNotNull()
    applied = transpiled & F.col(APPLY).isNotNull()
    level = (
        F.when(F.grouping("db") == 1, "total")
        .when(F.grouping("object_type") == 1, "database")
        .otherwise("type")
    )
    # A rollup of empty input has no grand total row, so add an uncounted placeholder row.
    placeholder = history.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("db")
    )
    return (
        get_first_success_times(history)
        .unionByName(placeholder, allowMissingColumns=True)
        .withColumn("is_object", F.col("db").isNotNull())
        .rollup("db", "object_type")
        .agg(
            level.alias("level"),
            F.count_if("is_object").alias("objects"),
            F.count_if(extracted).alias("extracted"),
            F.count_if(transpiled).alias("transpiled"),
            F.count_if(applied).alias("applied"),
        )
        .where("objects > 0 OR level = 'total'")
        .select(
            "level",
            "db",
            "object_type",
            "objects",
            "extracted",
            "transpiled",
            "applied",
        )
    )


def compute_daily_progress(history: DataFrame) -> DataFrame:
    """Count objects first completed per process and UTC day, with running and seven-day totals.

    Each process has a row for every day of the migration, so the windows see one row per day.
    """
    object_history = history.where(has_object_name())
    date_ranges = object_history.groupBy("process").agg(
        utc_day(F.min("timestamp")).alias("first_day"),
        utc_day(F.max("timestamp")).alias("last_day"),
    )
    all_days = date_ranges.agg(
        F.sequence(F.min("first_day"), F.max("last_day"))
    ).scalar()
    calendar = date_ranges.select("process", all_days.alias("days")).select(
        "process", F.explode("days").alias("day")
    )
    daily_completions = (
        object_history.where(succeeded())
        .groupBy("process", *OBJECT_KEY)
        .agg(utc_day(F.min("timestamp")).alias("day"))
        .groupBy("process", "day")
        .agg(F.count("*").alias("done"))
    )
    daily_window = Window.partitionBy("process").orderBy("day")
    return (
        calendar.join(daily_completions, ["process", "day"], "left")
        .fillna({"done": 0})
        .withColumn("done_total", F.sum("done").over(daily_window))
        .withColumn("done_7d", F.sum("done").over(daily_window.rowsBetween(-6, 0)))
    )


def estimate_weekly_objects(history: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct object counts for each process.

    Only HyperLogLog sketches are shuffled. The cumulative count merges the weekly sketches.
    """
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("process").orderBy("week_start")
    )
    return (
        history.where(has_object_name())
        .groupBy("process", utc_week(F.col("timestamp")).alias("week_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64(*OBJECT_KEY), _SKETCH_BITS).alias("sketch"),
        )
        .withColumn("objects", F.hll_sketch_estimate("sketch"))
        .withColumn("objects_to_date", F.hll_sketch_estimate(cumulative_sketch))
        .drop("sketch")
    )


def get_stage_backlog(history: DataFrame) -> DataFrame:
    """Return pending objects with their ``next_process``, ``waiting_since`` and ``failed_runs``.

    A transpile counts only if it ran after the current DDL was first extracted, and an apply only
    if it ran after the latest transpile.
    """
    pending = materialize(_get_pending_objects(history))
    failed_runs = (
        history.where(
            has_object_name() & failed() & F.col("process").isin(TRANSPILE, APPLY)
        )
        .select(*OBJECT_KEY, F.col("process").alias("next_process"), "timestamp")
        .distinct()
    )
    return (
        join_skewed(failed_runs, pending, [*OBJECT_KEY, "next_process"])
        .where("timestamp >= waiting_since")
        .unionByName(pending, allowMissingColumns=True)
        .groupBy(pending.columns)
        .agg(F.count("timestamp").alias("failed_runs"))
    )


def compute_stage_lead_times(history: DataFrame) -> DataFrame:
    """Compute lead times in hours between consecutive stages and count out-of-order objects."""
    group_cols = ["process", "object_type"]
    transitions = [
        F.struct(
            F.lit(process).alias("process"),
            F.unix_micros(previous_process).alias("start"),
            F.unix_micros(process).alias("end"),
        )
        for previous_process, process in zip(PROCESSES, PROCESSES[1:])
    ]
    lead_micros = F.col("end") - F.col("start")
    lead_times = (
        get_first_success_times(history.where(succeeded()))
        .select("object_type", F.inline(F.array(transitions)))
        .where(F.col("end").isNotNull())
        .select(
            *group_cols,
            F.when(lead_micros >= 0, lead_micros / HOUR_MICROS).alias("hours"),
        )
    )
    stats = lead_times.groupBy(group_cols).agg(
        F.count("hours").alias("in_order"),
        F.count_if(F.col("hours").isNull()).alias("out_of_order"),
        F.avg("hours").alias("mean_hours"),
    )
    percentiles = compute_exact_percentiles(
        lead_times, group_cols, "hours", {"median_hours": 0.5, "p90_hours": 0.9}
    )
    return stats.join(percentiles, group_cols, "left")


def _get_pending_objects(history: DataFrame) -> DataFrame:
    """Return unfinished objects with their ``next_process`` and ``waiting_since``."""
    latest_definition = F.max(F.struct("last_seen", "ddl_output", "first_seen"))
    current_definitions = (
        sightings(history)
        .groupBy(*OBJECT_KEY, "ddl_output")
        .agg(
            F.min("extracted_at").alias("first_seen"),
            F.max("extracted_at").alias("last_seen"),
        )
        .groupBy(OBJECT_KEY)
        .agg(latest_definition["first_seen"].alias("text_since"))
    )
    last_successes = (
        history.where(
            has_object_name() & succeeded() & F.col("process").isin(TRANSPILE, APPLY)
        )
        .groupBy(OBJECT_KEY)
        .agg(
            F.max(F.when(in_process(TRANSPILE), F.col("timestamp"))).alias(
                "converted_at"
            ),
            F.max(F.when(in_process(APPLY), F.col("timestamp"))).alias("applied_at"),
        )
    )

    def task_if_pending(process: str, done_at: str, due_at: str) -> Column:
        task = F.struct(
            F.lit(process).alias("next_process"), F.col(due_at).alias("waiting_since")
        )
        return F.when(F.col(done_at).isNull() | (F.col(done_at) < F.col(due_at)), task)

    next_task = F.coalesce(
        task_if_pending(TRANSPILE, done_at="converted_at", due_at="text_since"),
        task_if_pending(APPLY, done_at="applied_at", due_at="converted_at"),
    )
    return (
        current_definitions.join(last_successes, OBJECT_KEY, "left")
        .withColumn("task", next_task)
        .where("task IS NOT NULL")
        .select(*OBJECT_KEY, "task.*")
    )
