"""File stream sources, and helpers for starting ``foreachBatch`` and append queries.

Each job stores its checkpoint in its output directory, next to the tables that the checkpoint describes. Restarting a
job with the same directory resumes it. ``trigger_interval`` is a processing-time interval such as ``"1 minute"``;
without one, the job processes all available input and stops.
"""

import contextlib
import math
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyloom import storage
from tallyloom.functions.numbers import sum_or_zero
from tallyloom.operators.joins import join_lookup
from tallyloom.sinks.files import write_table
from tallyloom.sources.tables import SCHEMAS, read_table, table_path
from tallyloom.workspace import materialize_and_measure

# Metadata fields that together identify a specific version of a file.
_FILE_METADATA_FIELDS = ("file_path", "file_size", "file_modification_time")
_IN_PLACE_MARKER = "in place"
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_table_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the Parquet files that land in a directory, using the declared schema of ``table``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def read_backfill_stream(
    spark: SparkSession, data_dir: str, table: str, output_dir: str, batches: int
) -> DataFrame:
    """Stream a stored table for a backfill, splitting data added since the last run into about ``batches`` batches.

    A batch consists of whole files. A table with enough files on the first run is streamed in place on every run.
    Otherwise, each run rewrites the rows of its new files as smaller files in a landing directory that the stream
    watches. In both modes, modifying or deleting an already streamed file raises ``ValueError``, because its rows
    could be lost or duplicated.
    """
    landing_dir = f"{output_dir}/landing/{table}"
    delivery_ids = storage.list_children(spark, f"{landing_dir}/deliveries")
    source_df = read_table(spark, data_dir, table).selectExpr(
        "*", *(f"_metadata.{field} AS _{field}" for field in _FILE_METADATA_FIELDS)
    )
    file_keys = [f"_{field}" for field in _FILE_METADATA_FIELDS]
    new_files_df, total_file_count = materialize_and_measure(
        source_df.groupBy(*file_keys).count(), F.count("*")
    )
    if delivery_ids:
        seen_files_df = spark.read.schema(new_files_df.schema).parquet(
            *(f"{landing_dir}/files/{name}" for name in delivery_ids)
        )
        if changed_file := seen_files_df.join(
            new_files_df, file_keys, "left_anti"
        ).first():
            raise ValueError(
                f"{changed_file[0]} of {table} has changed or gone since it was streamed into {output_dir}."
            )
        new_files_df = new_files_df.join(seen_files_df, file_keys, "left_anti")

    new_file_count, row_count = new_files_df.agg(
        F.count("*"), sum_or_zero("count")
    ).first()
    in_place = new_file_count >= max(batches, 2)
    if delivery_ids:
        in_place = (
            storage.read_text(spark, f"{landing_dir}/deliveries/{delivery_ids[0]}")
            == _IN_PLACE_MARKER
        )
    if row_count or not delivery_ids:
        # No stream reads a delivery before it is committed, so an interrupted one can safely be rewritten.
        delivery_ids.append(f"{len(delivery_ids):012d}")
        if not in_place:
            new_rows_df = (
                join_lookup(
                    source_df, new_files_df.select(file_keys), file_keys, "left_semi"
                )
                if delivery_ids[:-1]
                else source_df
            )
            writer = new_rows_df.drop(*file_keys).write.option(
                "maxRecordsPerFile", math.ceil(row_count / batches)
            )
            writer.parquet(f"{landing_dir}/rows/{delivery_ids[-1]}", mode="overwrite")
        write_table(new_files_df, landing_dir, f"files/{delivery_ids[-1]}")
        storage.publish_text(
            spark,
            f"{landing_dir}/deliveries/{delivery_ids[-1]}",
            _IN_PLACE_MARKER if in_place else "copied",
        )
    if in_place:
        # With no new files, any remaining work comes from an interrupted run.
        return read_table_stream(
            spark,
            table_path(data_dir, table),
            table,
            max((new_file_count or total_file_count) // batches, 1),
        )
    file_count = storage.count_files(
        spark, f"{landing_dir}/rows/{delivery_ids[-1]}/*.parquet"
    )
    return read_table_stream(
        spark, f"{landing_dir}/rows/*", table, max(file_count // batches, 1)
    )


@contextlib.contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to the RocksDB state store so state can exceed the heap. Session settings take precedence."""
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_checkpoint_dir(output_dir: str) -> str:
    """Return the checkpoint location of the job that writes to ``output_dir``."""
    return f"{output_dir}/checkpoint"


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(spark):
        return triggered_writer.start(checkpointLocation=get_checkpoint_dir(output_dir))


def start_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its id. An interrupted batch is replayed on restart."""
    return _start(
        stream_df.sparkSession,
        stream_df.writeStream.foreachBatch(process_batch),
        output_dir,
        trigger_interval,
    )


def start_append_query(
    stream_df: DataFrame, output_dir: str, table_name: str, trigger_interval: str | None
) -> StreamingQuery:
    """Append the stream to a Parquet table with exactly-once semantics."""
    writer = stream_df.writeStream.format("parquet").option(
        "path", f"{output_dir}/{table_name}"
    )
    return _start(stream_df.sparkSession, writer, output_dir, trigger_interval)


def append_batch(
    df: DataFrame, output_dir: str, table_name: str, batch_id: int
) -> None:
    """Write a batch to its own table partition, so that retries are idempotent."""
    write_table(df.hint("rebalance"), output_dir, f"{table_name}/batch={batch_id}")
