"""Per-key operators. Selections and sums are reduced map-side before the shuffle, so hot keys stay cheap."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _build_sort_struct(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    return F.struct(
        *order_by, *(name for name in df.columns if name not in (*keys, *order_by))
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, sorted by ``order_by``. Nulls sort first."""
    latest = df.groupBy(*keys).agg(
        F.max(_build_sort_struct(df, keys, order_by)).alias("winner")
    )
    return latest.select(*keys, "winner.*").select(df.columns)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by``. Nulls sort first."""
    earliest = df.groupBy(*keys).agg(
        F.min(_build_sort_struct(df, keys, order_by)).alias("winner")
    )
    return earliest.select(*keys, "winner.*").select(df.columns)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows for each key, ranked from 1. Spark also applies the limit map-side."""
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n)


def sum_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum each non-key column per key, preserving its data type."""
    totals = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in df.drop(*keys).schema
    ]
    return df.groupBy(*keys).agg(*totals).select(df.columns)


def count_distinct_per_key(
    df: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Return the exact count of distinct non-null values for each non-null key."""
    return (
        df.dropna(subset=key_col)
        .groupBy(key_col)
        .agg(F.count_distinct(value_col).alias(output_col))
    )


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``updates`` plus the rows of ``target`` that have no matching key in ``updates``."""
    return (
        target.join(updates.hint("merge"), list(keys), "left_anti")
        .unionByName(updates)
        .select(target.columns)
    )


def require_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``ValueError`` with an example if any key is duplicated or has a null column."""
    has_null_key = F.array_contains(F.array(*(F.isnull(key) for key in keys)), True)
    violation = (
        df.groupBy(*keys).count().filter((F.col("count") > 1) | has_null_key).first()
    )
    if violation is not None:
        raise ValueError(
            f"Key ({', '.join(keys)}) must be filled and unique, but found {violation.asDict()}."
        )


def split_at_cutoffs(
    df: DataFrame, value: Column, cutoffs: Sequence
) -> Iterator[DataFrame]:
    """Split rows into successive batches: those whose non-null ``value`` is below each cutoff in turn, then the rest."""
    for cutoff in sorted(cutoffs):
        yield df.filter(value < cutoff)
        df = df.filter(value >= cutoff)
    yield df
