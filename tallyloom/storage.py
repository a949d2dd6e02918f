"""Helpers for listing paths and handling small marker files on any Hadoop-compatible file system."""

import contextlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, as Spark's file sources report it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def uri_path(spark: SparkSession, path: str) -> str:
    """Return the absolute ``path`` within its file system, without scheme or host."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def count_files(spark: SparkSession, pattern: str) -> int:
    """Count the files matching a glob pattern without fetching their names."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def get_input_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of a scan. URIs go directly from Spark's file index to the executors."""
    spark = scan_df.sparkSession
    jvm = scan_df.sparkSession._jvm
    uris = jvm.scala.Predef.genericWrapArray(scan_df._jdf.inputFiles()).toList()
    java_rdd = spark.sparkContext._jsc.parallelize(
        jvm.scala.jdk.javaapi.CollectionConverters.asJava(uris)
    )
    java_dataset = spark._jsparkSession.createDataset(
        java_rdd.rdd(), jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).toDF("uri")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_tail(spark: SparkSession, path: str, size: int) -> bytes:
    """Read the last ``size`` bytes of a file, or the whole file if it is shorter."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with contextlib.closing(fs.open(hadoop_path)) as stream:
        stream.seek(max(fs.getFileStatus(hadoop_path).getLen() - size, 0))
        return bytes(stream.readAllBytes())


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another run.")


def read_latest_record(spark: SparkSession, folder: str) -> tuple[int, dict]:
    """Return the sequence number and content of a directory's latest JSON record, or ``(0, {})`` if there is none."""
    names = list_children(spark, folder)
    if not names:
        return 0, {}
    return int(names[-1].removesuffix(".json")), json.loads(
        read_text(spark, f"{folder}/{names[-1]}")
    )


def publish_record(spark: SparkSession, folder: str, number: int, record: dict) -> None:
    """Write a numbered JSON record to a directory. Raise ``FileExistsError`` if another run has used that number."""
    publish_text(spark, f"{folder}/{number:012d}.json", json.dumps(record))
