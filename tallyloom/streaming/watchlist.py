"""Incremental maintenance of the exact top-N basket ranking, without scanning all basket counts in every batch.

There are nearly as many distinct baskets as orders, and a batch's baskets are scattered across the stored counts. The
top N baskets and N runners-up are therefore tracked in a *watchlist*, whose counts are stored separately and updated
incrementally. All other baskets are bounded by a *threshold*, a ranking position that none of them has reached. The
ranking is exact as long as at least N tracked baskets meet that threshold.

Each batch raises the threshold by the largest increase of any untracked basket, without reading the stored counts. If
too few tracked baskets meet it and only a few untracked baskets have increased, their counts are looked up instead. The
last resort is a full scan of the counts, which lowers the threshold again. The gap between the top baskets and the
runners-up grows with the number of orders, so full scans become less frequent over time.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.baskets import basket_ranking_order
from tallyloom.operators.keyed import sum_per_key
from tallyloom.sinks.keyed_table import KeyedTable
from tallyloom.workspace import materialize, materialize_and_measure


class _RankThreshold(NamedTuple):
    """A ranking position, defined by a count of ``orders`` with ``signature`` as the tiebreaker."""

    orders: int | None = None
    signature: str | None = None

    def is_cleared(self) -> Column:
        count = F.col("count_order")
        return (count > self.orders) | (
            (count == self.orders) & (F.col("signature") <= self.signature)
        )


def update_watchlist(
    watchlist_table: KeyedTable,
    counts_table: KeyedTable,
    deltas_df: DataFrame,
    top: int,
) -> DataFrame:
    """Return the watchlist rows after applying ``count_order`` deltas, which ``counts_table`` must already include.

    The result holds at most ``2 * top`` baskets with exact counts, including the ``top`` highest-ranked baskets overall.
    ``deltas_df`` must be materialized and have one row per basket.
    """
    threshold = (
        _get_stored_threshold(watchlist_table.read())
        if watchlist_table.exists
        else None
    )
    if threshold is None:
        return _build_watchlist(counts_table.read(), top, _RankThreshold())

    previous_df = watchlist_table.read().select("signature", "count_order")
    # The broadcast is bounded at ``2 * top`` rows, regardless of the total number of baskets.
    tracked_df = F.broadcast(previous_df.select(F.col("signature").alias("watched")))
    is_tracked = F.col("signature").eqNullSafe(F.col("watched"))
    totals_df = sum_per_key(
        previous_df.unionByName(deltas_df.join(tracked_df, is_tracked, "left_semi")),
        ["signature"],
    )
    candidates_df = materialize(totals_df.filter("count_order > 0"))
    untracked_increases_df = deltas_df.join(tracked_df, is_tracked, "left_anti").filter(
        "count_order > 0"
    )
    increased_count, max_increase = untracked_increases_df.agg(
        F.count("*"), F.max("count_order")
    ).first()
    raised_threshold = threshold._replace(orders=threshold.orders + (max_increase or 0))
    if candidates_df.filter(raised_threshold.is_cleared()).count() >= top:
        return _build_watchlist(candidates_df, top, raised_threshold)
    if 0 < increased_count <= top:
        candidates_df = candidates_df.unionByName(
            counts_table.matching(untracked_increases_df)
        )
        candidates_df, qualifying_count = materialize_and_measure(
            candidates_df, F.count_if(threshold.is_cleared())
        )
        if qualifying_count >= top:
            return _build_watchlist(candidates_df, top, threshold)
    return _build_watchlist(counts_table.read(), top, _RankThreshold())


def _build_watchlist(
    candidates_df: DataFrame, top: int, threshold: _RankThreshold
) -> DataFrame:
    top_baskets_df = (
        candidates_df.filter("count_order > 0")
        .orderBy(*basket_ranking_order())
        .limit(2 * top)
    )
    return top_baskets_df.withColumns(
        {
            "bar_orders": F.lit(threshold.orders).cast("long"),
            "bar_signature": F.lit(threshold.signature).cast("string"),
        }
    )


def _get_stored_threshold(watchlist_df: DataFrame) -> _RankThreshold | None:
    """Return the higher of the stored threshold and the last tracked basket, since the list may have been truncated."""
    last_row = watchlist_df.orderBy("count_order", F.desc("signature")).first()
    if last_row is None:
        return None
    thresholds = [
        _RankThreshold(last_row.count_order, last_row.signature),
        _RankThreshold(last_row.bar_orders, last_row.bar_signature),
    ]
    return min(
        (threshold for threshold in thresholds if threshold.orders),
        key=lambda threshold: (-threshold.orders, threshold.signature),
    )
