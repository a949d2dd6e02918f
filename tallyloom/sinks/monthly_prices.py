"""An incrementally refreshed table of monthly price statistics."""

import json
import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom import storage
from tallyloom.operators.keyed import sum_per_key
from tallyloom.operators.prices import (
    CHANNEL_SKU_KEYS,
    build_price_histogram,
    with_month,
)
from tallyloom.operators.statistics import STATISTICS, summarize_histogram
from tallyloom.sinks.files import write_table
from tallyloom.sources.feeds import filter_complete_lines, order_lines

_KEYS = ["sale_month", *CHANNEL_SKU_KEYS]
_SCHEMA = (
    "sale_month date, channel string, mat_no string, line_count bigint, "
    + ", ".join(f"{statistic}_price double" for statistic in STATISTICS)
)


class MonthlyPriceTable:
    """The ``monthly_prices`` Parquet table under ``folder``, partitioned by ``sale_month``.

    A late-arriving line changes the median of a past month. To avoid rereading historical lines, each load stores
    its price histogram in ``histograms``, and affected months are recomputed from those. A load is committed to
    ``applied_loads`` last, so if it fails earlier, the next run reprocesses the same rows and months.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def applied_loads(self) -> list[dict]:
        """Return the applied loads, oldest first.

        Each has an ``id``, a ``loaded_at`` high-water mark, a ``rows`` count, and line counts by month in ``months``.
        """
        if not (commit_files := self._records()):
            return []
        return json.loads(
            storage.read_text(
                self.spark, f"{self.folder}/applied_loads/{commit_files[-1]}"
            )
        )

    def catch_up(self, order_data: DataFrame, before: date | None = None) -> None:
        """Apply the rows loaded since the last high-water mark, and optionally ``before`` a date, as one load.

        ``order_data`` must be the full table. An applied load can gain rows if it was still being ingested or is
        redelivered, so each load's rows are recounted, which scans a single column. A load that has grown is
        reprocessed; one that has shrunk raises ``ValueError``.
        """
        loads = self.applied_loads()
        loaded_at = F.col("loaded_at")
        watermarks = [load["loaded_at"] for load in loads]
        if before:
            is_applied = (
                loaded_at <= _timestamp_literal(watermarks[-1])
                if watermarks
                else F.lit(False)
            )
            order_data = order_data.filter(
                is_applied | (loaded_at.cast("date") < before)
            )
        load_stats = _get_load_statistics(order_data, watermarks)
        if any(
            load_stats.get(index, {"rows": 0})["rows"] < load["rows"]
            for index, load in enumerate(loads)
        ):
            raise ValueError(
                "Rows of an applied load are gone from order_data; refresh into a new folder."
            )
        if len(loads) in load_stats:
            loads.append(
                {"loaded_at": load_stats[len(loads)]["newest"], "rows": 0, "months": {}}
            )
        pending_loads = [
            (index, load)
            for index, load in enumerate(loads)
            if load_stats[index]["rows"] > load["rows"]
        ]
        if not pending_loads:
            return

        changed_months = set()
        for index, load in pending_loads:
            df = (
                order_data.filter(loaded_at > _timestamp_literal(watermarks[index - 1]))
                if index
                else order_data
            )
            lines_df = with_month(
                filter_complete_lines(
                    order_lines(
                        df.filter(loaded_at <= _timestamp_literal(load["loaded_at"]))
                    )
                )
            )
            load_id = uuid.uuid4().hex
            histogram = build_price_histogram(lines_df, _KEYS)
            histogram = write_table(
                histogram,
                self.folder,
                f"histograms/load={load_id}",
                partition_by=["sale_month"],
            )
            month_counts = dict(
                histogram.groupBy(F.col("sale_month").cast("string"))
                .sum("line_count")
                .collect()
            )
            changed_months |= {
                month
                for month, count in month_counts.items()
                if count != load["months"].get(month)
            }
            load.update(id=load_id, rows=load_stats[index]["rows"], months=month_counts)
        if changed_months:
            self._rewrite(changed_months, loads, histogram.schema)
        commit_path = (
            f"{self.folder}/applied_loads/{len(self._records()) + 1:012d}.json"
        )
        storage.publish_text(self.spark, commit_path, json.dumps(loads))

    def _records(self) -> list[str]:
        return storage.list_children(self.spark, f"{self.folder}/applied_loads")

    def _rewrite(
        self, months: set[str], loads: list[dict], histogram_schema: StructType
    ) -> None:
        root = f"{self.folder}/histograms"
        paths = [
            f"{root}/load={load['id']}/sale_month={month}"
            for load in loads
            for month in load["months"]
            if month in months
        ]
        histograms = (
            self.spark.read.schema(histogram_schema)
            .option("basePath", root)
            .parquet(*paths)
            .drop("load")
        )
        stats_df = summarize_histogram(
            sum_per_key(histograms, [*_KEYS, "value"]), _KEYS, "price"
        )
        writer = stats_df.hint("rebalance", "sale_month").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(
            f"{self.folder}/monthly_prices", mode="overwrite", partitionBy="sale_month"
        )

    def read(self) -> DataFrame:
        """Return one row per month, channel and SKU, with its line count and unrounded price statistics."""
        empty_df = self.spark.createDataFrame([], _SCHEMA)
        if not storage.exists(self.spark, f"{self.folder}/monthly_prices"):
            return empty_df
        return (
            self.spark.read.schema(_SCHEMA)
            .parquet(f"{self.folder}/monthly_prices")
            .select(empty_df.columns)
        )


def _timestamp_literal(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def _get_load_statistics(
    order_data: DataFrame, watermarks: list[str]
) -> dict[int, dict]:
    """Return each load's row count (``rows``) and latest ``loaded_at`` (``newest``), keyed by load index.

    The ascending ``watermarks`` are the loads' inclusive upper bounds. Rows after the last one get the next index.
    """
    timestamps = F.from_json(F.lit(json.dumps(watermarks)), "array<string>").cast(
        "array<timestamp_ntz>"
    )
    earlier_watermarks = F.filter(
        timestamps, lambda watermark: watermark < F.col("loaded_at")
    )
    by_load = (
        order_data.groupBy("loaded_at")
        .count()
        .groupBy(F.size(earlier_watermarks).alias("number"))
    )
    stats_df = by_load.agg(
        F.sum("count").alias("rows"), F.max("loaded_at").cast("string").alias("newest")
    )
    return {row.number: row.asDict() for row in stats_df.collect()}
