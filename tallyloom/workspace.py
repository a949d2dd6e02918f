"""Helpers for partitioning intermediate results and materializing them in shared storage to survive executor loss."""

import math
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Session config key that caps the average rows per task in stages that hold all their rows in memory.
MAX_TASK_ROWS = "spark.tallyloom.maxTaskRows"
_DEFAULT_MAX_TASK_ROWS = 400_000
_MIN_SPLITS_PER_CORE_TO_SKIP_CHECK = 8


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="tallyloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_shared_dir(spark)}/tallyloom-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint, for reuse or to truncate its lineage."""
    get_shared_dir(df.sparkSession)
    # New expression IDs avoid ambiguous column references when the result is joined back to its source.
    return df.checkpoint().toDF(*df.columns)


def materialize_and_measure(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return an aggregate metric observed in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def materialize_to_parquet(df: DataFrame, *partition_by: str) -> DataFrame:
    """Compute ``df`` once into a new Parquet table in the shared directory, for results too large to checkpoint.

    Unlike a checkpoint, the table supports column and partition pruning, and Spark never cleans it up.
    """
    path = resolve_output_dir(df.sparkSession)
    df.write.parquet(path, partitionBy=list(partition_by), compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_default_partition_count(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_partition_count_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that uses all cores and keeps the average rows per task within ``MAX_TASK_ROWS``.

    Spark sizes partitions by compressed bytes, which can put many millions of narrow rows into one task's hash table.
    """
    max_rows_per_task = int(spark.conf.get(MAX_TASK_ROWS, str(_DEFAULT_MAX_TASK_ROWS)))
    return max(
        math.ceil(row_count / max_rows_per_task), spark.sparkContext.defaultParallelism
    )


def repartition_for_fan_out(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ahead of a step that multiplies rows, as Spark would pick too few partitions from the input size."""
    return df.repartition(get_default_partition_count(df.sparkSession), *keys)


def ensure_min_parallelism(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer non-empty splits than cores; otherwise return it unchanged.

    Pages and workbooks compress so well that a single split can take minutes to decode. Files are split by size, but
    each row group belongs to a single split, so scans of only a few files are checked for empty splits.
    """
    if scan_df.isStreaming:
        return scan_df
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    num_splits = scan_df.rdd.getNumPartitions()
    if (
        num_cores <= num_splits < _MIN_SPLITS_PER_CORE_TO_SKIP_CHECK * num_cores
        and 0 < len(scan_df.inputFiles()) < num_cores
    ):
        num_splits = scan_df.select(F.spark_partition_id()).distinct().count()
    return scan_df if num_splits >= num_cores else scan_df.repartition(num_cores)
