"""Skew-aware joins of a large table to a lookup table.

Spark's built-in optimizations are not enough here. Its size estimates favour broadcasting a well-compressed large table
over a lookup derived from a join. It also does not split a hot key in a stream, or when the next step groups by that key.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.numbers import sum_or_zero
from tallyloom.workspace import materialize_and_measure, get_default_partition_count

_BYTES_PER_FIELD = 8
_BUCKETS_PER_TASK = 32
# A hot key gets enough salts to make each of its splits this many times smaller than an average task.
_PARTITIONS_PER_TASK = 4
_DEFAULT_SALT_COUNT = 32


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.match(r"(-?[0-9]+)([kmgtp]?)", setting).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


@dataclass(frozen=True)
class Lookup:
    """Materialized ``rows``, and whether they measure under ``spark.sql.autoBroadcastJoinThreshold``."""

    rows: DataFrame
    small: bool

    @classmethod
    def of(cls, rows: DataFrame) -> "Lookup":
        """Materialize ``rows`` and measure their size in bytes in the same pass."""
        return cls.measured(rows, F.count("*"))[0]

    @classmethod
    def measured(cls, rows: DataFrame, metric: Column) -> tuple["Lookup", Any]:
        """Like :meth:`of`, but also return the aggregate ``metric``, computed in the same pass."""
        variable_width_cols = [
            name for name, dtype in rows.dtypes if dtype in ("string", "binary")
        ]
        nested_json_cols = [
            F.to_json(name) for name, dtype in rows.dtypes if "<" in dtype
        ]
        byte_lengths = (
            F.coalesce(F.octet_length(column), F.lit(0))
            for column in variable_width_cols + nested_json_cols
        )
        row_bytes = sum(byte_lengths, F.lit(_BYTES_PER_FIELD * len(rows.columns)))
        rows, (total_bytes, metric_value) = materialize_and_measure(
            rows, F.struct(F.sum(row_bytes), metric)
        )
        return (
            cls(
                rows,
                small=(total_bytes or 0) <= _get_broadcast_threshold(rows.sparkSession),
            ),
            metric_value,
        )

    def reshaped(self, transform: Callable[[DataFrame], DataFrame]) -> "Lookup":
        """Apply ``transform`` without measuring again. It must not significantly increase the lookup's size."""
        return Lookup(transform(self.rows), self.small)


def join_lookup(
    rows: DataFrame,
    lookup: Lookup | DataFrame,
    on: Sequence[str],
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join to a lookup, broadcasting it if small and salting hot keys otherwise.

    Detecting hot keys requires a scan of ``rows``. That is not possible for a stream, so all its keys are salted. The
    sort-merge join uses at least ``tasks`` partitions; if omitted, Spark chooses the number based on data size.
    """
    lookup = lookup if isinstance(lookup, Lookup) else Lookup.of(lookup)
    if lookup.small:
        return rows.join(F.broadcast(lookup.rows), list(on), how)
    num_salts = (
        F.lit(_DEFAULT_SALT_COUNT)
        if rows.isStreaming
        else _compute_salt_counts(rows, on, tasks)
    )
    if num_salts is None:
        return _merge_join(rows, lookup.rows, list(on), how, tasks)
    salted_rows, replicated_lookup = salt(rows, lookup.rows, num_salts)
    return _merge_join(salted_rows, replicated_lookup, [*on, "salt"], how, tasks).drop(
        "salt"
    )


def _merge_join(
    rows: DataFrame, other: DataFrame, on: list[str], how: str, tasks: int | None
) -> DataFrame:
    if tasks:
        rows = rows.repartition(tasks, *on)
        other = other.repartition(tasks, *on)
    return rows.join(other.hint("merge"), on, how)


def salt(
    rows: DataFrame, other: DataFrame, num_salts: Column | int = _DEFAULT_SALT_COUNT
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` join key: ``rows`` each get one of ``num_salts`` values, and ``other`` is replicated per value.

    The salt is a hash of the row's content and partition ID, which spreads out even exact duplicates. It never depends
    on row order, which can change when a task is retried.
    """
    return (
        rows.withColumn(
            "salt", F.pmod(F.hash(*rows.columns, F.spark_partition_id()), num_salts)
        ),
        other.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts) - 1))),
    )


def has_hot_key(rows: DataFrame, keys: Sequence[str], tasks: int) -> bool:
    """Check whether any key may exceed the average row count across ``tasks`` tasks. This scans ``rows``."""
    return _compute_salt_counts(rows, keys, tasks) is not None


def _compute_salt_counts(
    rows: DataFrame, keys: Sequence[str], tasks: int | None
) -> Column | None:
    """Return the salt count for each row's key (1 unless the key is hot), or None if there are no hot keys.

    A key is hot if it has more rows than an average task. Rows are counted per hash bucket to bound the size of the
    aggregation, so the few keys that share a hot key's bucket are salted too.
    """
    tasks = tasks or get_default_partition_count(rows.sparkSession)
    bucket = F.pmod(F.xxhash64(*keys), tasks * _BUCKETS_PER_TASK)
    bucket_counts, row_count = materialize_and_measure(
        rows.groupBy(bucket.alias("bucket")).count(), sum_or_zero("count")
    )
    buckets_by_salt_count = defaultdict(list)
    for hot_bucket, count in bucket_counts.filter(
        F.col("count") * tasks > row_count
    ).take(tasks):
        buckets_by_salt_count[
            2 ** math.ceil(math.log2(_PARTITIONS_PER_TASK * tasks * count / row_count))
        ].append(hot_bucket)
    if not buckets_by_salt_count:
        return None
    return F.coalesce(
        *(
            F.when(bucket.isin(buckets), num_salts)
            for num_salts, buckets in buckets_by_salt_count.items()
        ),
        F.lit(1)
    )
