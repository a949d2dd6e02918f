"""Key-sorted Parquet folders with a per-file min/max index, which lets lookups skip files."""

import functools
import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tallyloom.operators.joins import salt
from tallyloom.workspace import (
    get_default_partition_count,
    get_partition_count_for_rows,
)

# File count and rows per file both grow with the square root of the row count: a billion rows make about 2,000 files.
_FILE_ROWS_SQRT_FACTOR = 16
_RANGE_INDEX_PATH = "_index/ranges"


def write_sorted(
    df: DataFrame,
    folder: str,
    keys: Sequence[str],
    secondary_keys: Sequence[str],
    estimated_rows: int,
    combine: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> int:
    """Write ``df`` to a new folder, sorted by ``keys``, and return the number of rows written.

    ``secondary_keys`` lets a hot key be split across partitions. Rows that match on both sets of keys land in the same
    partition, so ``combine`` can merge them without another shuffle.
    """
    observation = Observation()
    sort_cols = list(dict.fromkeys([*keys, *secondary_keys]))
    df = combine(
        df.repartitionByRange(
            get_partition_count_for_rows(df.sparkSession, estimated_rows), *sort_cols
        )
    )
    sorted_df = df.sortWithinPartitions(*sort_cols).observe(
        observation, F.count("*").alias("rows")
    )
    sorted_df.write.option(
        "maxRecordsPerFile", _FILE_ROWS_SQRT_FACTOR * math.isqrt(estimated_rows)
    ).parquet(folder)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(folder)
    by_file = stored_df.groupBy(F.col("_metadata.file_name").alias("file"))
    index_df = by_file.agg(
        F.min(F.struct(*keys)).alias("low"), F.max(F.struct(*keys)).alias("high")
    )
    index_df.write.parquet(f"{folder}/{_RANGE_INDEX_PATH}")
    return observation.get["rows"]


def find_overlapping_files(
    folders: Sequence[str], ranges_df: DataFrame
) -> dict[str, list[str]]:
    """Return, per sorted folder, the files whose key range overlaps any ``low`` to ``high`` range in ``ranges_df``.

    There can be any number of query ranges, so this avoids comparing each with every file. Ranges outside the overall
    key bounds are dropped and the rest are salted across tasks, each with a full copy of the file index. A single sweep
    in descending key order then finds, for each file, the lowest start among ranges that end at or after its start.
    """
    paths_by_folder = {folder: [] for folder in folders}
    if not folders:
        return paths_by_folder
    reader = ranges_df.sparkSession.read.schema(
        ranges_df.selectExpr("low", "high", "'' AS file").schema
    )
    file_index = (
        reader.parquet(f"{folder}/{_RANGE_INDEX_PATH}").withColumn(
            "folder", F.lit(folder)
        )
        for folder in folders
    )
    file_index = functools.reduce(DataFrame.union, file_index)
    bounds_df = F.broadcast(
        file_index.agg(F.min("low").alias("first"), F.max("high").alias("last"))
    )
    ranges_df = ranges_df.join(
        bounds_df,
        (F.col("high") >= F.col("first")) & (F.col("low") <= F.col("last")),
        "left_semi",
    )
    ranges_df, file_index = salt(
        ranges_df, file_index, get_default_partition_count(ranges_df.sparkSession)
    )
    is_query_range = F.isnull("file")
    sort_key = F.when(is_query_range, F.col("high")).otherwise(F.col("low"))
    window = Window.partitionBy("salt").orderBy(sort_key.desc(), is_query_range.desc())
    min_start = F.min(F.when(is_query_range, F.col("low"))).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    sweep_df = ranges_df.unionByName(file_index, allowMissingColumns=True).withColumn(
        "start", min_start
    )
    overlapping_df = sweep_df.filter(
        ~is_query_range & (F.col("start") <= F.col("high"))
    )
    for folder, file in overlapping_df.select("folder", "file").distinct().collect():
        paths_by_folder[folder].append(f"{folder}/{file}")
    return paths_by_folder
