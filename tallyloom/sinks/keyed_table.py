"""A keyed Parquet table with atomic, incremental loads whose cost is proportional to the changed data.

Plain Parquet has no ``MERGE``, and overwriting a table while reading it loses data if the job fails. Each load is
therefore written to its own folder, a *layer*, and committed by a small version file that lists the current layers.
Reads merge the layers by key. The newest layers are compacted once they approach the size of the preceding one, which
keeps the layer count logarithmic. Large layers are sorted by key, so lookups can skip files based on their key ranges.
Concurrent writers are not supported.
"""

import functools
import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom import storage
from tallyloom.operators import keyed
from tallyloom.operators.joins import Lookup, join_lookup
from tallyloom.sinks.sorted_files import find_overlapping_files, write_sorted
from tallyloom.workspace import (
    get_default_partition_count,
    get_partition_count_for_rows,
)

# Session config key for the row count up to which a layer is not worth sorting and is always scanned in full.
MAX_UNSORTED_ROWS = "spark.tallyloom.maxUnsortedRows"
_DEFAULT_MAX_UNSORTED_ROWS = 200_000
# A layer is not compacted while its row count exceeds this multiple of all newer layers combined.
_LAYER_SIZE_RATIO = 2
# Compaction fan-in for write-heavy tables: every batch adds many rows and no batch does a full scan.
WIDE_FAN_IN = 8


@dataclass(frozen=True)
class Keying:
    """A table's ``keys`` and the strategy for merging rows with the same key.

    Duplicates are summed if ``summed`` is set, or reduced to the latest row by ``latest_by``; otherwise the later load
    wins. Rows are sorted by ``looked_up_by``, a subset of the keys that defaults to all of them. Set ``read_whole`` for
    tables that are only ever scanned in full, so that no layer is shuffled just to sort it.

    Compaction runs once ``fan_in`` layers are of similar size. Higher values mean fewer rewrites but more layers to
    read.
    """

    keys: Sequence[str]
    summed: bool = False
    latest_by: Sequence[str] = ()
    looked_up_by: Sequence[str] = ()
    read_whole: bool = False
    fan_in: int = 2


def _should_compact(layers: list[dict], newer_row_count: int) -> bool:
    return bool(layers) and layers[-1]["rows"] <= _LAYER_SIZE_RATIO * newer_row_count


def _total_row_count(layers: list[dict]) -> int:
    return sum(layer["rows"] for layer in layers)


class KeyedTable:
    """A keyed table at ``path``. ``keying`` is only needed on creation, as it is stored in the table metadata."""

    def __init__(
        self, spark: SparkSession, path: str, keying: Keying | None = None
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._state = {"version": 0, "layers": [], "last_batch": -1}
        if versions := storage.list_children(spark, f"{self.path}/versions"):
            self._state = json.loads(
                storage.read_text(spark, f"{self.path}/versions/{versions[-1]}")
            )
        self._keying = Keying(**self._state["keying"]) if versions else keying

    @property
    def exists(self) -> bool:
        """Whether any load has been committed."""
        return self._state["version"] > 0

    @property
    def can_skip_files(self) -> bool:
        """Whether the table has a sorted layer. Until it is large enough to have one, every lookup is a full scan."""
        return any(layer.get("sorted") for layer in self._state["layers"])

    def require_exists(self) -> None:
        """Raise ``FileNotFoundError`` if the table does not exist."""
        if not self.exists:
            raise FileNotFoundError(f"There is no table in {self.path}.")

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a streaming batch has already been loaded."""
        return batch_id <= self._state["last_batch"]

    def read(self) -> DataFrame:
        """Read the table, merging its layers into one row per key."""
        self.require_exists()
        layers = self._state["layers"]
        layers_df = self._stack(layers)
        row_count = _total_row_count(layers)
        if len(layers) == 1:
            return layers_df.drop("_age")
        if self._keying.read_whole and self._is_large(row_count):
            # This merge-on-read does the work of deferred compactions, so bound its task size the same way. There is
            # no key skew, as each key appears at most once per layer.
            num_tasks = max(
                get_partition_count_for_rows(self.spark, row_count),
                get_default_partition_count(self.spark),
            )
            layers_df = layers_df.repartitionByRange(num_tasks, *self._keying.keys)
        return self._one_per_key(layers_df)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match any row of ``keys_df`` on the lookup columns.

        In sorted layers, only files whose key range contains a requested key are read. Increasing keys, such as new
        order numbers, are therefore almost free to look up, while each late-arriving key costs one file read.
        """
        self.require_exists()
        columns = self._lookup_columns
        lookup = Lookup.of(self._as_stored(keys_df, columns).distinct())
        stored_df = self._overlapping(
            lookup.rows.select(F.struct(*columns), F.struct(*columns))
        )
        return self._one_per_key(join_lookup(stored_df, lookup, columns, "left_semi"))

    def known_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the distinct lookup keys in ``keys_df`` that exist in the table.

        Only key columns are shuffled. When most keys are new, passing just the existing ones to :meth:`matching` avoids
        shuffling all the stored rows that lie between them.
        """
        self.require_exists()
        columns = self._lookup_columns
        lookup, key_count = Lookup.measured(
            self._as_stored(keys_df, columns).distinct(), F.count("*")
        )
        stored_df = self._overlapping(
            lookup.rows.select(F.struct(*columns), F.struct(*columns))
        ).select(*columns)
        num_tasks = get_partition_count_for_rows(
            self.spark, key_count + stored_df.count()
        )
        return join_lookup(
            stored_df, lookup, columns, "left_semi", num_tasks
        ).distinct()

    def onward_from(self, starts_df: DataFrame, end: Any) -> DataFrame:
        """Like :meth:`matching`, but range-scan the last lookup column from ``starts_df`` to ``end``, inclusive.

        ``starts_df`` must be unique on the other lookup columns.
        """
        self.require_exists()
        *join_keys, range_col = columns = self._lookup_columns
        lookup = Lookup.of(self._as_stored(starts_df, columns))
        upper_bound = F.struct(
            *join_keys,
            F.lit(end).cast(self._schema[range_col].dataType).alias(range_col),
        )
        stored_df = self._overlapping(
            lookup.rows.select(F.struct(*columns), upper_bound)
        )
        joined_df = join_lookup(
            stored_df,
            lookup.reshaped(lambda df: df.withColumnRenamed(range_col, "_start")),
            join_keys,
        )
        return self._one_per_key(
            joined_df.filter(F.col(range_col).between(F.col("_start"), end))
        )

    def load(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Merge rows into the table by its merge spec, creating it if needed. Replayed batches are skipped."""
        if batch_id is not None and self.has_batch(batch_id):
            return
        df = self._as_stored(df, self._schema.names) if self.exists else df
        self._publish(
            [*self._state["layers"], self._write(self._reduce(df))], df.schema, batch_id
        )

    def load_reduced(self, df: DataFrame, row_count: int, batch_id: int) -> None:
        """Like :meth:`load`, for ``row_count`` materialized rows with unique keys.

        The rows are written only once, directly to their final layer.
        """
        if self.has_batch(batch_id):
            return
        df = self._as_stored(df, self._schema.names) if self.exists else df
        self._publish(
            self._topped(self._state["layers"], df, row_count), df.schema, batch_id
        )

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert rows into an existing table. Fails if ``updates_df`` contains duplicate keys."""
        self.require_exists()
        layer = self._write(self._as_stored(updates_df, self._schema.names))
        keyed.require_unique_keys(self._stack([layer]), self._keying.keys)
        self._publish([*self._state["layers"], layer], self._schema)

    def overwrite(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Replace all layers with ``df``, whose keys must be unique. To compact a table, pass it its own rows."""
        self._publish([self._write(df)], df.schema, batch_id)

    def superseded_folders(self) -> list[str]:
        """List the data folders the table no longer references. They can be deleted once no job is using the table."""
        root = f"{self.path}/data"
        active = {layer["folder"] for layer in self._state["layers"]}
        return [
            f"{root}/{folder}"
            for folder in storage.list_children(self.spark, root)
            if folder not in active
        ]

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self._state["schema"])

    def _as_stored(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return df.select(*columns).to(
            StructType([self._schema[name] for name in columns])
        )

    @property
    def _lookup_columns(self) -> Sequence[str]:
        return self._keying.looked_up_by or self._keying.keys

    def _folder(self, layer: dict) -> str:
        return f"{self.path}/data/{layer['folder']}"

    def _stack(
        self, layers: list[dict], files_by_folder: Mapping[str, list[str]] | None = None
    ) -> DataFrame:
        """Union the layers, adding an ``_age`` column. For folders in ``files_by_folder``, read only those files."""
        reader = self.spark.read.schema(self._schema)
        folders = map(self._folder, layers)
        layer_dfs = (
            reader.parquet(*(files_by_folder or {}).get(folder, [folder]))
            for folder in folders
        )
        return functools.reduce(
            DataFrame.union,
            (df.withColumn("_age", F.lit(-i)) for i, df in enumerate(layer_dfs)),
        )

    def _overlapping(self, ranges_df: DataFrame) -> DataFrame:
        sorted_folders = [
            self._folder(layer)
            for layer in self._state["layers"]
            if layer.get("sorted")
        ]
        return self._stack(
            self._state["layers"],
            find_overlapping_files(sorted_folders, ranges_df.toDF("low", "high")),
        )

    def _one_per_key(self, layers_df: DataFrame) -> DataFrame:
        if not (self._keying.summed or self._keying.latest_by):
            min_age = F.min("_age").over(Window.partitionBy(*self._keying.keys))
            layers_df = layers_df.withColumn("_age", F.col("_age") - min_age).filter(
                "_age = 0"
            )
        return self._reduce(layers_df.select(self._schema.names))

    def _reduce(self, df: DataFrame) -> DataFrame:
        if self._keying.latest_by:
            return keyed.latest_per_key(df, self._keying.keys, self._keying.latest_by)
        return keyed.sum_per_key(df, self._keying.keys) if self._keying.summed else df

    def _write(self, df: DataFrame) -> dict:
        layer = {"folder": uuid.uuid4().hex}
        observation = Observation()
        df.observe(observation, F.count("*").alias("rows")).write.parquet(
            self._folder(layer)
        )
        return layer | observation.get

    def _is_large(self, row_count: int) -> bool:
        return row_count > int(
            self.spark.conf.get(MAX_UNSORTED_ROWS, str(_DEFAULT_MAX_UNSORTED_ROWS))
        )

    def _settled(self, layers: list[dict], schema: StructType) -> list[dict]:
        """Compact the newest layers if needed, sort the result if it is large, and return the updated layer list."""
        *older, newest = [layer for layer in layers if layer["rows"]] or layers[-1:]
        needs_sorting = self._is_large(newest["rows"]) and not (
            newest.get("sorted") or self._keying.read_whole
        )
        if not (needs_sorting or self._due_for_merge(older, newest["rows"])):
            return [*older, newest]
        return self._topped(
            older,
            self.spark.read.schema(schema).parquet(self._folder(newest)),
            newest["rows"],
        )

    def _due_for_merge(self, layers: list[dict], row_count: int) -> list[dict]:
        """Return the trailing layers to compact with a new layer of ``row_count`` rows; none if below the fan-in."""
        retained = list(layers)
        while _should_compact(retained, row_count):
            row_count += retained.pop()["rows"]
        candidates = layers[len(retained) :]
        return candidates if len(candidates) + 1 >= self._keying.fan_in else []

    def _topped(self, layers: list[dict], df: DataFrame, row_count: int) -> list[dict]:
        """Write ``df`` (unique keys) and any layers due for compaction as one layer; return the updated layer list."""
        to_compact = self._due_for_merge(layers, row_count)
        retained = layers[: len(layers) - len(to_compact)]
        row_count = row_count + _total_row_count(to_compact)
        if to_compact:
            df = self._stack(to_compact).unionByName(
                df.withColumn("_age", F.lit(-len(to_compact)))
            )

        def merge_by_key(layers_df: DataFrame) -> DataFrame:
            return self._one_per_key(layers_df) if to_compact else layers_df

        if not self._is_large(row_count):
            return [*retained, self._write(merge_by_key(df))]
        layer = {"folder": uuid.uuid4().hex, "sorted": True}
        keys = self._keying.keys
        layer["rows"] = write_sorted(
            df, self._folder(layer), self._lookup_columns, keys, row_count, merge_by_key
        )
        return [*retained, layer]

    def _publish(
        self, layers: list[dict], schema: StructType, batch_id: int | None = None
    ) -> None:
        state = {
            "version": self._state["version"] + 1,
            "keying": asdict(self._keying),
            "layers": self._settled(layers, schema),
            "last_batch": self._state["last_batch"] if batch_id is None else batch_id,
            "schema": schema.toNullable().jsonValue(),
        }
        storage.publish_text(
            self.spark,
            f"{self.path}/versions/{state['version']:012d}.json",
            json.dumps(state),
        )
        self._state = state
