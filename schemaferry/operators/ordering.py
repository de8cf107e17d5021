"""Order-dependent calculations on groups that may be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from schemaferry.operators.skew import join_skewed
from schemaferry.workspace import materialize


def with_exclusive_running_totals(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], **measures: Column
) -> DataFrame:
    """Add a running total of each named measure within its group, excluding the current row.

    ``order`` must be unique within a group, and ``group_cols`` must not contain nulls. Rows are
    range-partitioned about evenly, regardless of group size. Each partition computes its local
    totals and adds an offset: the same group's total over the preceding partitions.
    """
    keys = list(group_cols) or ["_everything"]
    # Range boundaries are sampled, so materialize the partitioning before using it twice.
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order).withColumns(
            {**measures, "_range": F.spark_partition_id(), "_everything": F.lit(0)}
        )
    )

    def sum_preceding(
        name: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(name)

    # At most one group spans each boundary, so there are fewer offset rows than partitions.
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .select(
            *keys,
            "_range",
            F.row_number()
            .over(Window.partitionBy(keys).orderBy("_range"))
            .alias("_nth"),
            F.struct(
                *[sum_preceding(n, keys, ["_range"]).alias(n) for n in measures]
            ).alias("_carry"),
        )
        .where("_nth > 1")
    )
    totals = {
        name: sum_preceding(name, [*keys, "_range"], order)
        + F.zeroifnull(F.col("_carry")[name])
        for name in measures
    }
    return (
        partitioned.join(F.broadcast(offsets), [*keys, "_range"], "left")
        .withColumns(totals)
        .select(*df.columns, *measures)
    )


def compute_exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Compute linearly interpolated percentiles of each group's non-null values, one per column.

    Avoids Spark's ``percentile``, which holds all distinct values of a group in one task's memory.
    """
    value_counts = materialize(
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("_n"))
    )
    ranked = with_exclusive_running_totals(
        value_counts, group_cols, [value_col], _below=F.col("_n")
    )
    group_sizes = value_counts.groupBy(*group_cols).agg(F.sum("_n").alias("_size"))

    def value_at(rank: Column) -> Column:
        return F.max(F.when(F.col("_below") <= rank, F.col(value_col)))

    def interpolate(fraction: float) -> Column:
        rank = (F.col("_size") - 1) * fraction
        low = value_at(F.floor(rank))
        high = value_at(F.ceil(rank))
        return low + (high - low) * (rank - F.floor(rank))

    return (
        join_skewed(ranked, group_sizes, group_cols)
        .groupBy(*group_cols, "_size")
        .agg(
            *[interpolate(fraction).alias(name) for name, fraction in fractions.items()]
        )
        .drop("_size")
    )


def merge_runs_into_streaks(
    runs: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Merge consecutive runs that have the same ``value_col``, which must not be null.

    ``runs`` has one row per group and ``timestamp``. The result has one row per streak: the
    group, the value, ``number`` (1-based), ``is_first``, ``started_at``, ``ended_at`` (the start
    of the next streak, or null) and ``runs``.

    Runs are range-partitioned about evenly, regardless of group size, and merged locally first.
    Only a group's first and last streak in a partition can cross a boundary, so the task that
    merges a group across partitions receives at most two rows from each.
    """
    range_window = Window.partitionBy(*group_cols, "range").orderBy("timestamp")
    streak_number = F.first("lane_number").over(range_window) + F.col("part") - 1
    return (
        _merge_partial_streaks(
            _find_partial_streaks(runs, group_cols, value_col), group_cols, value_col
        )
        .withColumn("number", streak_number.cast("int"))
        .where("opens")
        .select(
            *group_cols,
            value_col,
            "number",
            F.expr("part = 1 AND lane_number = 1").alias("is_first"),
            F.col("timestamp").alias("started_at"),
            "ended_at",
            "runs",
        )
    )


def _find_partial_streaks(
    runs: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Find streaks per group and ``range``, numbered by ``part``. The last has no ``ended_at``."""
    range_window = Window.partitionBy(*group_cols, "range")
    ordered_window = range_window.orderBy("timestamp")
    next_streak_start = F.coalesce(
        F.lead("run").over(ordered_window), F.col("runs_of_range") + 1
    )
    return (
        runs.select(*group_cols, value_col, "timestamp")
        .repartitionByRange(*group_cols, "timestamp")
        .withColumn("range", F.spark_partition_id())
        .withColumns(
            {
                "run": F.row_number().over(ordered_window),
                "runs_of_range": F.count("*").over(range_window),
                "opens": _differs_from_previous(value_col, ordered_window),
            }
        )
        .where("opens")
        .withColumns(
            {
                "part": F.row_number().over(ordered_window),
                "runs": next_streak_start - F.col("run"),
                "ended_at": F.lead("timestamp").over(ordered_window),
            }
        )
    )


def _merge_partial_streaks(
    partial_streaks: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Give each part its full streak's ``runs`` and ``ended_at``; ``opens`` flags the first part.

    Interior parts use their range partition ID as the ``lane``. Boundary parts share the null
    lane, where ``lane_number`` is the streak number, counting interior streaks as well.
    """
    part = F.col("part")
    lane_window = Window.partitionBy(*group_cols, "lane").orderBy("timestamp")
    streak_window = Window.partitionBy(*group_cols, "lane", "lane_number")
    is_interior = (part > 1) & F.col("ended_at").isNotNull()
    increment = F.when(part > 1, part - 1).otherwise(F.col("opens").cast("int"))
    return (
        partial_streaks.withColumn("lane", F.when(is_interior, F.col("range")))
        .withColumns(
            {
                "opens": (part > 1) | _differs_from_previous(value_col, lane_window),
                "ended_at": F.coalesce(
                    "ended_at", F.lead("timestamp").over(lane_window)
                ),
            }
        )
        .withColumn("lane_number", F.sum(increment).over(lane_window))
        .withColumns(
            {
                "runs": F.sum("runs").over(streak_window),
                "ended_at": F.max_by("ended_at", "timestamp").over(streak_window),
            }
        )
    )


def _differs_from_previous(value_col: str, window: WindowSpec) -> Column:
    return ~F.col(value_col).eqNullSafe(F.lag(value_col).over(window))
