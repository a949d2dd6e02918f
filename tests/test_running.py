import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tallyloom.operators.running import (
    nearest_non_null,
    min_non_null,
    with_running_measures,
    stock,
    total,
)
from tallyloom.operators.statistics import exact_median
from tests.helpers import assert_same_rows


def reference_floored_sum(values):
    running_sum = 0
    for value in values:
        running_sum = max(running_sum + value, 0)
    return running_sum


def test_running_measures_match_reference_per_key(spark, any_windows):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"cold{rng.randrange(40)}"]),
            datetime(2024, 1, 1) + timedelta(microseconds=rng.randrange(20) * 700),
            f"tie-break {i}",
            rng.choice([None, -3, -1, 1, 2]),
        )
        for i in range(400)
    ]
    result_df = with_running_measures(
        spark.createDataFrame(
            rows, "key string, at timestamp_ntz, tag string, value long"
        ),
        ["key"],
        ["at", "tag"],
        before={
            "sum": total("value"),
            "lag": nearest_non_null("value"),
            "low": min_non_null("value"),
            "stock": stock("value"),
        },
        after={"lead": nearest_non_null("value"), "rest": total("value")},
        overall={"whole": total("value"), "final": stock("value")},
    )

    expected = []
    for row in rows:
        group_rows = sorted(
            other[1:] for other in rows if other[0] == row[0] and other[3] is not None
        )
        preceding = [
            group_row[2] for group_row in group_rows if group_row[:2] < row[1:3]
        ]
        following = [
            group_row[2] for group_row in group_rows if group_row[:2] > row[1:3]
        ]
        all_values = [group_row[2] for group_row in group_rows]
        before = (
            sum(preceding),
            preceding[-1] if preceding else None,
            min(preceding, default=None),
            reference_floored_sum(preceding),
        )
        after = following[0] if following else None, sum(following)
        expected.append(
            (*row, *before, *after, sum(all_values), reference_floored_sum(all_values))
        )
    assert_same_rows(result_df, expected)


def test_hot_key_is_distributed_across_partitions(spark):
    skewed_df = spark.range(600_000).select(
        F.greatest("id", F.lit(200_000)).alias("key"), F.xxhash64("id").alias("at")
    )
    counted_df = with_running_measures(
        skewed_df, ["key"], ["at"], before={"earlier": total(F.lit(1))}
    )
    by_partition = (
        counted_df.withColumn("task", F.spark_partition_id())
        .filter("key = 200000")
        .groupBy("task")
    )
    partition_stats = by_partition.agg(
        F.count("*").alias("rows"), F.sum("earlier").alias("earlier")
    ).collect()
    assert sum(stats.earlier for stats in partition_stats) == sum(range(200_001))
    assert max(stats.rows for stats in partition_stats) < 100_000


def test_exact_median(spark, any_windows):
    rng = random.Random(2)
    rows = [
        (rng.choice("aaaabcd"), rng.choice([None, 5, rng.randrange(-99, 99)]))
        for _ in range(300)
    ]
    values_by_key = defaultdict(list)
    for key, value in rows:
        values_by_key[key] += [] if value is None else [value]
    result_df = exact_median(
        spark.createDataFrame([*rows, ("e", None)], "key string, value long"),
        ["key"],
        "value",
        "m",
    )
    assert_same_rows(
        result_df,
        [(key, statistics.median(values)) for key, values in values_by_key.items()],
    )
