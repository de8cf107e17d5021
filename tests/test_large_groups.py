"""Tests for operators that handle groups too large for a single task."""

import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from schemaferry.operators.ordering import (
    compute_exact_percentiles,
    merge_runs_into_streaks,
    with_exclusive_running_totals,
)
from schemaferry.operators.skew import join_many_to_many, join_skewed
from tests.support import (
    at,
    to_multiset,
    get_executed_plan,
    make_df,
    force_multiple_partitions,
    settings,
)


def test_skew_join_splits_hot_key_between_two_aggregations(spark):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS k", "id"
    )
    joined_df = join_skewed(skewed_df, skewed_df.groupBy("k").count(), ["k"]).distinct()
    low_threshold_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with settings(spark, low_threshold_conf):
        assert "skew=true" in get_executed_plan(joined_df.agg(F.sum("count")))


def test_many_to_many_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(600).selectExpr("if(id % 3 = 0, 0, id) AS k", "id")
    joined_df = join_many_to_many(
        skewed_df, skewed_df.withColumnRenamed("id", "other"), ["k"], block_size=5
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == joined_df.distinct().count() == 200 * 200 + 400
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_running_totals_accumulate_across_range_partitions(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice("aHHHHHHz"), position, rng.randint(0, 9)) for position in range(400)
    ]
    totals, expected = defaultdict(int), []
    for group, position, amount in rows:
        expected.append((group, position, amount, totals[group]))
        totals[group] += amount
    with force_multiple_partitions(spark):
        source_df = make_df(spark, "g string, place int, amount int", rows)
        assert to_multiset(
            with_exclusive_running_totals(
                source_df, ["g"], ["place"], total=F.col("amount")
            )
        ) == to_multiset(expected)


def test_percentiles_match_numpy(spark):
    rng = random.Random(4)
    values_by_size = {
        size: [rng.randint(0, 40) / 4 for _ in range(size)] for size in (1, 2, 11, 300)
    }
    rows = [
        (size, value)
        for size in values_by_size
        for value in [*values_by_size[size], None]
    ]
    quantiles = {"lowest": 0.0, "median": 0.5, "high": 0.9, "highest": 1.0}
    with force_multiple_partitions(spark):
        result_df = compute_exact_percentiles(
            make_df(spark, "g int, v double", rows), ["g"], "v", quantiles
        )
        actual = {size: percentiles for size, *percentiles in result_df.collect()}
    for size, group_values in values_by_size.items():
        assert actual[size] == pytest.approx(
            np.quantile(group_values, list(quantiles.values()))
        )


@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_streaks_merge_across_range_partitions(spark, ranges):
    rng = random.Random(5)
    rows, expected = [], []
    for group, probability in enumerate([0.0, 0.03, 0.2, 0.5, 0.5]):
        runs = [
            (at(hour), rng.random() < probability)
            for hour in sorted(rng.sample(range(400), 70))
        ]
        rows += [(group, *run) for run in runs]
        streaks = [
            list(streak_runs)
            for _, streak_runs in groupby(runs, key=lambda run: run[1])
        ]
        end_times = [streak[0][0] for streak in streaks[1:]] + [None]
        for streak_number, (streak, end_time) in enumerate(zip(streaks, end_times), 1):
            start_time, value = streak[0]
            expected.append(
                (
                    group,
                    value,
                    streak_number,
                    streak_number == 1,
                    start_time,
                    end_time,
                    len(streak),
                )
            )
    runs = make_df(spark, "g int, timestamp timestamp, v boolean", rows)
    with force_multiple_partitions(spark), settings(
        spark, {"spark.sql.shuffle.partitions": str(ranges)}
    ):
        assert to_multiset(merge_runs_into_streaks(runs, ["g"], "v")) == to_multiset(
            expected
        )


def test_streaks_in_same_group_and_minute_are_distributed_across_partitions(spark):
    runs_df = spark.range(6000).selectExpr(
        "0 AS g", "timestamp_millis(id) timestamp", "id % 2 AS v"
    )
    with force_multiple_partitions(spark), settings(
        spark, {"spark.sql.shuffle.partitions": "16"}
    ):
        rows = (
            merge_runs_into_streaks(runs_df, ["g"], "v")
            .select("number", F.spark_partition_id())
            .collect()
        )
    assert sorted(streak_number for streak_number, _ in rows) == list(range(1, 6001))
    assert (
        max(Counter(partition_id for _, partition_id in rows).values()) < len(rows) / 3
    )
