"""Uniform random shuffle into shards of exact sizes, using only native Spark expressions.

Follows Gustedt, "Efficient Sampling of Random Permutations" (2008). The number of rows that a uniform shuffle sends
from each partition to each shard is hypergeometrically distributed, so this communication matrix is sampled first.
Each partition permutes its rows and assigns them to shards according to the matrix. After a single exchange, each
shard permutes the rows it received.

The matrix always has one column per shard, regardless of scale. It is sampled in batches of partitions into a table,
which is broadcast if its measured size is small enough and sort-merge joined to the rows otherwise.
"""

import json
import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.numbers import binary_search_count
from tallyloom.llm.batches import lengths_to_offsets, temp_column_name
from tallyloom.operators.joins import Lookup
from tallyloom.workspace import materialize, get_default_partition_count

CELLS_DRAWN_AT_ONCE = 1 << 22

_SLICES_PER_TASK = 16
# monotonically_increasing_id() stores the row index in this many low bits, and the partition id in the bits above.
_PLACE_BITS = 33


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it, both zero-based, uniformly at random.

    Shard sizes differ by at most one row, and lower-numbered shards get the extra rows. The result is deterministic
    for a given seed and input partitioning. Partitions are checkpointed after being permuted, so a retried task
    assigns exactly the rows that were counted. Each shard is permuted in random slices and need not fit in one task.

    Column values are never inspected, so nulls, long texts, ties, duplicate rows and hot keys need no special handling.
    Empty input gives empty output. All columns pass through, but existing ``shard`` and ``slot`` columns are replaced.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    row_id_col, partition_col, shard_ends_col, slice_col = (
        temp_column_name() for _ in range(4)
    )

    def random_key(salt: int) -> Column:
        return F.xxhash64(F.lit(seed), F.lit(salt), row_id_col)

    def count_by_key(key: Column, df: DataFrame) -> np.ndarray:
        counts = dict(df.groupBy(key).count().collect())
        return np.array(
            [counts.get(index, 0) for index in range(max(counts, default=0) + 1)]
        )

    indexed = rows.withColumn(row_id_col, F.monotonically_increasing_id())
    permuted = materialize(
        indexed.sortWithinPartitions(random_key(0)).withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    permuted = permuted.withColumn(partition_col, F.shiftright(row_id_col, _PLACE_BITS))
    allocation = _build_allocation_table(
        rows.sparkSession, count_by_key(F.col(partition_col), permuted), shards, seed
    )
    allocation = Lookup.of(allocation.toDF(partition_col, shard_ends_col))
    joined = permuted.join(
        (
            F.broadcast(allocation.rows)
            if allocation.small
            else allocation.rows.hint("merge")
        ),
        partition_col,
    )
    row_index = F.col(row_id_col) % (1 << _PLACE_BITS)
    assigned = joined.withColumn(
        "shard",
        binary_search_count(
            shards, lambda shard: F.get(shard_ends_col, shard) <= row_index
        ),
    )

    slices_per_shard = math.ceil(
        _SLICES_PER_TASK * get_default_partition_count(rows.sparkSession) / shards
    )
    assigned = assigned.drop(partition_col, shard_ends_col).withColumn(
        slice_col,
        F.col("shard") * slices_per_shard
        + F.pmod(random_key(1), slices_per_shard).cast("int"),
    )
    slot = (
        F.row_number()
        .over(Window.partitionBy(slice_col).orderBy(random_key(2), row_id_col))
        .cast("long")
        - 1
    )
    if slices_per_shard > 1:
        offsets = lengths_to_offsets(count_by_key(F.col(slice_col), assigned))
        slot += F.get(
            _long_array_literal(
                offsets
                - offsets[
                    np.arange(len(offsets)) // slices_per_shard * slices_per_shard
                ]
            ),
            F.col(slice_col),
        )
    return assigned.withColumn("slot", slot).drop(row_id_col, slice_col)


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write Parquet to a new ``folder``, partitioned by ``shard``, with each file sorted by ``slot``."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def sample_communication_matrix(
    partition_sizes: Sequence[int], shards: int, seed: int
) -> Iterator[np.ndarray]:
    """Yield, for each partition, the number of rows it sends to each evenly sized shard in a uniform shuffle."""
    rng = np.random.default_rng(seed)
    base_size, remainder = divmod(int(sum(partition_sizes)), shards)
    remaining_capacity = base_size + (np.arange(shards) < remainder)
    for size in partition_sizes:
        shard_counts = _sample_hypergeometric(remaining_capacity, size, rng)
        remaining_capacity -= shard_counts
        yield shard_counts


def _build_allocation_table(
    spark: SparkSession, partition_sizes: Sequence[int], shards: int, seed: int
) -> DataFrame:
    """Build a table of partition ids and the cumulative row counts that each partition sends to the shards."""
    batch_dfs = []
    matrix_rows = enumerate(sample_communication_matrix(partition_sizes, shards, seed))
    for batch in batched(matrix_rows, max(CELLS_DRAWN_AT_ONCE // shards, 1)):
        partition_ids, counts = zip(*batch)
        batch_df = spark.createDataFrame(
            pa.table(
                {"partition": partition_ids, "ends": list(np.cumsum(counts, axis=1))}
            )
        )
        batch_dfs.append(
            batch_df if len(batch) == len(partition_sizes) else materialize(batch_df)
        )
    return reduce(DataFrame.union, batch_dfs)


def _sample_hypergeometric(
    population: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement and count them by category. NumPy's sampler is capped at 10 ** 9.

    This is equivalent to giving each item a random key and selecting the smallest keys. Binomial draws give the number
    of keys below a pivot in each category, and the search continues on one side of the pivot, as in quickselect.
    """
    sampled = np.zeros_like(population)
    while sample_size:
        below_pivot = rng.binomial(population, sample_size / population.sum())
        if below_pivot.sum() > sample_size:
            population = below_pivot
        else:
            sampled = sampled + below_pivot
            population = population - below_pivot
            sample_size = sample_size - below_pivot.sum()
    return sampled


def _long_array_literal(values: np.ndarray) -> Column:
    """Build an array of longs as a single constant in the query plan, rather than one expression per element."""
    return F.from_json(F.lit(json.dumps(values.tolist())), "array<bigint>")
