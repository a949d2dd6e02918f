"""Streaming jobs for ``order_data`` rows. Lines may arrive arbitrarily late, so no job sets a watermark."""

from datetime import timedelta
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions.numbers import sum_or_zero
from tallyloom.operators import baskets, prices
from tallyloom.operators.digests import update_digests, digest
from tallyloom.operators.joins import Lookup, join_lookup
from tallyloom.operators.keyed import sum_per_key
from tallyloom.sinks.keyed_table import WIDE_FAN_IN, KeyedTable, Keying
from tallyloom.sources.feeds import filter_complete_lines, order_lines
from tallyloom.streaming.runner import append_batch, start_append_query, start_batches
from tallyloom.streaming.watchlist import update_watchlist
from tallyloom.workspace import (
    materialize,
    materialize_and_measure,
    get_partition_count_for_rows,
)


def start_price_structure(
    orders: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain exact price statistics per channel and SKU in the keyed table ``price_structure``."""
    lines = filter_complete_lines(order_lines(orders)).select(
        *prices.CHANNEL_SKU_KEYS, "unit_price", "qty"
    )
    return start_batches(
        lines, partial(add_prices, output_dir=output_dir), output_dir, trigger_interval
    )


def add_prices(lines: DataFrame, batch_id: int, output_dir: str) -> None:
    """Update the digests in ``price_structure`` with a batch of complete sales lines.

    The batch is merged into ``price_histograms``. While that table is small, the digests for the batch's channels and
    SKUs are recomputed from it. Once it is larger, it is read only for keys whose median or mode cannot be updated
    incrementally.
    """
    spark = lines.sparkSession
    keys = prices.CHANNEL_SKU_KEYS
    digest_table = KeyedTable(spark, f"{output_dir}/price_structure", Keying(keys))
    # The digests are committed last, so a retried batch still sees their pre-batch state.
    if digest_table.has_batch(batch_id):
        return
    delta_df = materialize(prices.build_price_histogram(lines, keys))
    histogram_spec = Keying([*keys, "value"], summed=True, looked_up_by=keys)
    histogram_table = KeyedTable(
        spark, f"{output_dir}/price_histograms", histogram_spec
    )
    histogram_table.load(delta_df, batch_id)
    if digest_table.exists and histogram_table.can_skip_files:
        digests_df = _compute_updated_digests(digest_table, histogram_table, delta_df)
    else:
        digests_df = digest(
            histogram_table.matching(delta_df) if digest_table.exists else delta_df,
            keys,
            "price",
        )
    digest_table.load(digests_df, batch_id)


def _compute_updated_digests(
    digest_table: KeyedTable, histogram_table: KeyedTable, delta_df: DataFrame
) -> DataFrame:
    """Return updated digests for the keys in ``delta_df``, which holds the full history of any key with no digest."""
    keys = prices.CHANNEL_SKU_KEYS
    previous_digests = Lookup.of(digest_table.matching(delta_df))
    needs_recompute = ~F.col("settled")
    updated_df, recompute_count = materialize_and_measure(
        update_digests(previous_digests, delta_df, keys, "price"),
        F.count_if(needs_recompute),
    )
    full_histograms_df = join_lookup(delta_df, previous_digests, keys, "left_anti")
    if recompute_count:
        full_histograms_df = full_histograms_df.unionByName(
            histogram_table.matching(updated_df.filter(needs_recompute))
        )
    return (
        updated_df.filter(~needs_recompute)
        .drop("settled")
        .unionByName(digest(full_histograms_df, keys, "price"))
    )


def start_daily_sales(
    orders: DataFrame,
    output_dir: str,
    late_after: timedelta,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the keyed table ``daily_sales``, deduplicating by ``line_id`` no matter how late a duplicate arrives.

    Lines loaded more than ``late_after`` after their order time are excluded from the sales totals, counted
    separately and written to ``late_lines``.
    """
    is_late = F.col("late")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        append_batch(
            batch_df.filter(is_late).drop("late"), output_dir, "late_lines", batch_id
        )
        totals_df = batch_df.groupBy("sale_date", "channel").agg(
            F.count_if(~is_late).alias("line_count"),
            *(
                sum_or_zero(F.when(~is_late, F.col(name))).alias(name)
                for name in ("qty", "amount")
            ),
            F.count_if(is_late).alias("late_lines"),
        )
        merge_spec = Keying(["sale_date", "channel"], summed=True)
        KeyedTable(batch_df.sparkSession, f"{output_dir}/daily_sales", merge_spec).load(
            totals_df, batch_id
        )

    lines = (
        order_lines(orders)
        .filter("channel IS NOT NULL AND order_cdate IS NOT NULL")
        .withColumn("late", F.col("loaded_at") - F.col("order_cdate") > late_after)
        .select(
            "line_id",
            "order_no",
            "channel",
            "mat_no",
            "sale_date",
            "qty",
            "amount",
            "loaded_at",
            "late",
        )
        # These columns are only stored for late lines, so null them out on other lines to reduce shuffle size.
        .withColumns(
            {
                name: F.when(is_late, F.col(name))
                for name in ("order_no", "mat_no", "loaded_at")
            }
        )
        .dropDuplicates(["line_id"])
    )
    return start_batches(lines, process_batch, output_dir, trigger_interval)


def start_order_totals(
    orders: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the keyed table ``order_totals``, deduplicating by ``line_id`` no matter how late a duplicate arrives.

    Processed ids are stored in the keyed table ``counted_lines``. Ids increase over time, so a batch lookup reads only
    the files whose ranges cover its late or duplicate lines, and no executor has to hold all ids as state.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        seen_ids_table = KeyedTable(
            spark, f"{output_dir}/counted_lines", Keying(["line_id"])
        )
        # The ids are committed last, so a retried batch identifies the same lines as new.
        if seen_ids_table.has_batch(batch_id):
            return
        new_lines_df = materialize(batch_df.distinct())
        if seen_ids_table.exists:
            new_lines_df = materialize(
                new_lines_df.join(
                    seen_ids_table.matching(new_lines_df).hint("merge"),
                    "line_id",
                    "left_anti",
                )
            )
        totals_df = new_lines_df.groupBy("order_no").agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("quantity") < 0).alias("returned_lines"),
            *(sum_or_zero(name).alias(name) for name in ("quantity", "amount")),
        )
        KeyedTable(
            spark, f"{output_dir}/order_totals", Keying(["order_no"], summed=True)
        ).load(totals_df, batch_id)
        seen_ids_table.load(new_lines_df.select("line_id"), batch_id)

    lines = orders.filter("order_no IS NOT NULL").select(
        "line_id", "order_no", "quantity", "amount"
    )
    return start_batches(lines, process_batch, output_dir, trigger_interval)


def start_price_alerts(
    orders: DataFrame,
    reference_prices_df: DataFrame,
    output_dir: str,
    below: float,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each line priced under ``below`` times its reference price to ``price_alerts`` exactly once.

    Lines are filtered before they are deduplicated, so the state store holds only alerts.
    """
    alerts_df = prices.find_underpriced_lines(
        filter_complete_lines(order_lines(orders)), reference_prices_df, below
    ).dropDuplicates(["line_id"])
    return start_append_query(alerts_df, output_dir, "price_alerts", trigger_interval)


def start_basket_ranking(
    orders: DataFrame,
    products_df: DataFrame,
    output_dir: str,
    top: int,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the keyed table ``basket_ranking`` as late lines and returns modify earlier orders.

    For each order in a batch, ``basket_counts`` is decremented for its previous basket and incremented for its
    updated basket. Both baskets are rebuilt from the stored ``order_items``.
    """
    item_spec = Keying(
        baskets.ITEM_KEY, summed=True, looked_up_by=["order_no"], fan_in=WIDE_FAN_IN
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        items = KeyedTable(
            batch_df.sparkSession, f"{output_dir}/order_items", item_spec
        )
        # The items are committed last, so a retried batch still sees the pre-batch state of its orders.
        if items.has_batch(batch_id):
            return
        # Unlike a checkpoint, persist() lets Spark reuse the existing partitioning by order.
        incoming_df = baskets.order_items(batch_df, products_df).persist(
            StorageLevel.DISK_ONLY
        )
        try:
            item_count = incoming_df.count()
            rank_baskets(
                _compute_basket_deltas(items, incoming_df, item_count),
                batch_id,
                output_dir,
                top,
            )
            items.load_reduced(incoming_df, item_count, batch_id)
        finally:
            incoming_df.unpersist()

    return start_batches(
        orders.select("order_no", "mat_no", "quantity"),
        process_batch,
        output_dir,
        trigger_interval,
    )


def _compute_basket_deltas(
    items: KeyedTable, incoming_df: DataFrame, item_count: int
) -> DataFrame:
    """Return ``count_order`` deltas for each order in ``incoming_df``: 1 for its new basket and -1 for its old one.

    Stored items are co-partitioned with the incoming items, which are shuffled only if the combined row count
    requires more partitions.
    """
    min_partitions = incoming_df.rdd.getNumPartitions()

    def repartition_by_order(df: DataFrame, row_count: int) -> DataFrame:
        return df.repartition(
            max(
                get_partition_count_for_rows(df.sparkSession, row_count), min_partitions
            ),
            "order_no",
        )

    def build_deltas(df: DataFrame, delta: int) -> DataFrame:
        return baskets.build_baskets(df).select(
            "signature", F.lit(delta).cast("long").alias("count_order")
        )

    if not items.exists:
        return build_deltas(repartition_by_order(incoming_df, item_count), 1)
    previous_df, previous_count = materialize_and_measure(
        items.matching(items.known_keys(incoming_df)), F.count("*")
    )
    row_count = previous_count + item_count
    previous_df = repartition_by_order(previous_df, row_count)
    current_df = sum_per_key(
        previous_df.unionByName(repartition_by_order(incoming_df, row_count)),
        baskets.ITEM_KEY,
    )
    return build_deltas(current_df, 1).union(build_deltas(previous_df, -1))


def rank_baskets(changes: DataFrame, batch_id: int, output_dir: str, top: int) -> None:
    """Apply a batch's ``count_order`` deltas per ``signature`` to ``basket_counts`` and refresh ``basket_ranking``.

    The ranking is derived from ``basket_watchlist``, so most batches do not need to read the stored counts.
    """
    spark = changes.sparkSession
    basket_spec = Keying(["signature"])
    counts_table = KeyedTable(
        spark, f"{output_dir}/basket_counts", Keying(["signature"], summed=True)
    )
    changes, basket_count = materialize_and_measure(
        sum_per_key(changes, ["signature"]), F.count("*")
    )
    counts_table.load_reduced(changes, basket_count, batch_id)
    watchlist_table = KeyedTable(spark, f"{output_dir}/basket_watchlist", basket_spec)
    if not watchlist_table.has_batch(batch_id):
        watchlist_table.overwrite(
            update_watchlist(watchlist_table, counts_table, changes, top), batch_id
        )
    ranking_df = (
        watchlist_table.read()
        .select("signature", "count_order")
        .orderBy(*baskets.basket_ranking_order())
        .limit(top)
    )
    KeyedTable(spark, f"{output_dir}/basket_ranking", basket_spec).overwrite(ranking_df)
