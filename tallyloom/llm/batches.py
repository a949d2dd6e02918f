"""Helpers for running vectorized NumPy and Arrow code over a text column in size-bounded chunks."""

import ctypes
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegralType, StructType

SLICE_BYTES = 1 << 20


def get_text_buffer(texts: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each text's start offset, plus the end offset. Nulls count as empty."""
    texts = texts.cast(pa.large_binary())
    texts = texts.fill_null(b"") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(
    data: bytes | pa.Buffer, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment, returning 0 for empty segments. The segments must cover all values."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def chunk_slices(offsets: np.ndarray, target_size: int) -> list[slice]:
    """Group consecutive segments into chunks. A chunk may exceed ``target_size``, but by less than its last segment."""
    chunk_starts = np.flatnonzero(np.diff(offsets[:-1] // target_size, prepend=-1))
    return [
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(offsets) - 1])
    ]


def _release_memory() -> None:
    """Release freed memory to the OS. Spark reuses Python workers, which would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about ``slice_bytes`` of ``text``. Individual texts are never split."""
    for batch in batches:
        for chunk in chunk_slices(get_text_buffer(batch["text"])[1], slice_bytes):
            yield batch[chunk]
        _release_memory()


def make_text_udf(
    compute_fn: Callable[..., Mapping[str, Any]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps a text column, and any additional columns, to a struct with the given ``schema``.

    ``compute_fn`` receives a slice of each column and returns an array for each field. Task memory usage therefore
    depends on ``slice_bytes`` and the longest text, not on the partition size.
    """
    result_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(result_type))

    def to_struct_array(values: Mapping[str, Any]) -> pa.StructArray:
        arrays = [pa.array(values[field.name], field.type) for field in arrow_fields]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = chunk_slices(get_text_buffer(columns[0])[1], slice_bytes)
        results = [
            to_struct_array(compute_fn(*(column[chunk] for column in columns)))
            for chunk in chunks
        ]
        _release_memory()
        return pa.concat_arrays(results)

    # Mark the UDF as nondeterministic so that Spark does not evaluate it twice when a filter also uses the result.
    return F.arrow_udf(process_batch, result_type).asNondeterministic()


def doc_id_as_long(documents_df: DataFrame) -> Column:
    """Cast ``doc_id`` to long, failing fast with a ``ValueError`` if it is not an integer column."""
    if not isinstance(documents_df.select("doc_id").schema[0].dataType, IntegralType):
        raise ValueError(
            "This operator needs an integer doc_id; number the documents first."
        )
    return F.col("doc_id").cast("long").alias("doc_id")


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"working_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing any existing column with the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)
