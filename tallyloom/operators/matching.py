"""Match reversals to the entries they cancel in a ledger of signed quantities.

A reversal is a negative entry with no reference to its original. It matches an earlier, still open positive
entry with the same key and absolute quantity (``size``). Instead of replaying a FIFO queue row by row, matching
uses two running counts: of the ``booked`` positive entries before a row, the last ``waiting`` are still open.
The oldest open entry therefore has rank ``booked - waiting``, and entries with the same rank form a pair.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.graph import connected_components
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.running import (
    WindowMeasure,
    nearest_non_null,
    min_non_null,
    with_running_measures,
    stock,
    total,
)
from tallyloom.workspace import materialize

_WORKING_COLUMNS = {
    "size",
    "rank",
    "booked",
    "waiting",
    "matched",
    "taken",
    "height",
    "supplied",
    "left",
    "start",
}


@dataclass(frozen=True)
class Ledger:
    """A ledger of signed entries, matched on ``keys`` and ordered by the unique ``id`` column.

    Entries with a null key, or a null or zero quantity, never match.
    """

    entries: DataFrame
    keys: Sequence[str]
    id: str = "id"
    quantity: str = "quantity"

    def __post_init__(self) -> None:
        if conflicts := _WORKING_COLUMNS.intersection(
            map(str.lower, self.entries.columns)
        ):
            raise ValueError(
                f"Matching uses the column names {sorted(conflicts)} itself; rename them first."
            )

    @property
    def _positive(self) -> Column:
        return F.col(self.quantity) > 0

    @property
    def _queue(self) -> list[str]:
        return [*self.keys, "size"]

    @property
    def _keyed(self) -> Column:
        return ~F.array_contains(F.array(*map(F.isnull, self.keys)), True)

    def _matchable(self) -> DataFrame:
        matchable_df = self.entries.filter(self._keyed & (F.col(self.quantity) != 0))
        return matchable_df.withColumn("size", F.abs(self.quantity))

    def _queued(self, **after_measures: WindowMeasure) -> DataFrame:
        """Return matchable entries with ``booked`` and ``waiting`` counts, a FIFO ``rank`` and a ``matched`` flag."""
        booked = total(self._positive.cast("long"))
        waiting = stock(F.signum(self.quantity).cast("long"))
        running_df = with_running_measures(
            self._matchable(),
            self._queue,
            [self.id],
            before={"booked": booked, "waiting": waiting},
            after=after_measures,
            overall={"booked_in_all": booked, "left_waiting": waiting},
        )
        is_reversed = F.col("booked") < F.col("booked_in_all") - F.col("left_waiting")
        return running_df.withColumns(
            {
                "rank": F.when(self._positive, F.col("booked")).otherwise(
                    F.col("booked") - F.col("waiting")
                ),
                "matched": F.when(self._positive, is_reversed).otherwise(
                    F.col("waiting") > 0
                ),
            }
        )

    def _pair_up(self, ranked_df: DataFrame, carry: Sequence[str]) -> DataFrame:
        """Pair each reversal with the entry of the same rank. Unmatched reversals get null ``plus_`` columns."""
        columns = {"id": self.id, **{name: name for name in carry}}
        agg_exprs = [
            F.max(F.when(condition, F.col(source))).alias(f"{prefix}_{name}")
            for prefix, condition in (
                ("plus", self._positive),
                ("minus", ~self._positive),
            )
            for name, source in columns.items()
        ]
        unmatched_id = F.when(~F.col("matched"), F.col(self.id)).alias("orphan")
        filtered_df = ranked_df.filter(F.col("matched") | ~self._positive)
        return (
            filtered_df.groupBy(*self._queue, "rank", unmatched_id)
            .agg(*agg_exprs)
            .drop("size", "rank", "orphan")
        )

    def earliest_first(self, carry: Sequence[str] = ()) -> DataFrame:
        """Match each reversal to the oldest open entry (FIFO).

        Returns one row per reversal with the keys, ``minus_id`` and ``plus_id`` (null if unmatched).
        Each ``carry`` column is included from both sides as ``plus_<name>`` and ``minus_<name>``.
        """
        return self._pair_up(self._queued(), carry)

    def latest_first(self) -> DataFrame:
        """Match each reversal to the newest open entry (LIFO).

        Returns one row per reversal with ``minus_id``, ``plus_id`` and the FIFO match as ``earliest_plus_id``.
        Pushes and pops alternate at each stack depth, so a reversal matches the previous entry at its depth.
        The stack depth equals the FIFO queue length, so both strategies leave the same reversals unmatched.
        """
        stack_depth = F.col("waiting") + self._positive.cast("long")
        columns = [
            *self._queue,
            self.id,
            self.quantity,
            "rank",
            "matched",
            stack_depth.alias("height"),
        ]
        ranked_df = materialize(self._queued().select(columns))
        stack_df = with_running_measures(
            ranked_df,
            [*self._queue, "height"],
            [self.id],
            before={"below": nearest_non_null(self.id)},
        )
        lifo_df = stack_df.filter(~self._positive).select(
            F.col(self.id).alias("minus_id"),
            F.when(F.col("matched"), F.col("below")).alias("plus_id"),
        )
        fifo_df = self._pair_up(ranked_df, ()).select(
            "minus_id", F.col("plus_id").alias("earliest_plus_id")
        )
        return lifo_df.join(fifo_df, "minus_id")

    def positives(self) -> DataFrame:
        """Return all positive entries, with a ``taken`` flag for those reversed under FIFO matching.

        ``booked`` counts earlier positive entries with the same key and size; ``waiting`` counts those open at the time.
        """
        columns = self.entries.columns
        ranked_df = (
            self._queued()
            .filter(self._positive)
            .select(*columns, "matched", "booked", "waiting")
        )
        null_key_df = self.entries.filter(self._positive & ~self._keyed).select(
            "*", F.lit(False), F.lit(0), F.lit(0)
        )
        return ranked_df.union(null_key_df).withColumnRenamed("matched", "taken")

    def candidates(self) -> DataFrame:
        """Return the count and id range of the earlier entries that each ``minus_id`` could reverse."""
        positive_id = F.when(self._positive, F.col(self.id))
        measures = {
            "candidates": total(self._positive.cast("long")),
            "earliest_id": min_non_null(positive_id),
            "latest_id": nearest_non_null(positive_id),
        }
        running_df = with_running_measures(
            self._matchable(), self._queue, [self.id], before=measures
        )
        return running_df.filter(~self._positive).select(
            F.col(self.id).alias("minus_id"), *measures
        )

    def with_reversals(self) -> DataFrame:
        """Return all entries whose key has at least one negative entry."""
        reversal_keys_df = (
            self.entries.filter(F.col(self.quantity) < 0).select(*self.keys).distinct()
        )
        return join_lookup(
            self.entries, reversal_keys_df, self.keys, "left_semi"
        ).select(self.entries.columns)

    def correction_chains(self) -> DataFrame:
        """Summarize each chain of entries, reversals and re-entries.

        Returns ``first_id``, ``last_id``, ``reversals`` and ``stands`` (true if the chain ends in a re-entry).
        A re-entry is a positive entry that directly follows a matched reversal in its queue. Ids increase along a
        chain, so its first entry is the minimum node of its connected component.
        """
        ranked_df = self._queued(
            following=nearest_non_null(
                F.struct(F.when(self._positive, F.col(self.id)).alias("id"))
            )
        )
        pairs_df = self._pair_up(
            ranked_df.withColumn("reentry", F.col("following.id")), ["reentry"]
        )
        edges_df = materialize(
            pairs_df.dropna(subset="plus_id").select(
                "plus_id", "minus_id", "minus_reentry"
            )
        )
        components_df = connected_components(
            edges_df.select("plus_id", "minus_reentry")
        )
        return (
            edges_df.join(components_df, F.col("plus_id") == F.col("node"), "left")
            .groupBy(F.coalesce("component", "plus_id").alias("first_id"))
            .agg(
                F.max(F.coalesce("minus_reentry", "minus_id")).alias("last_id"),
                F.count("*").alias("reversals"),
                F.every(F.col("minus_reentry").isNotNull()).alias("stands"),
            )
        )

    def allocations(self) -> DataFrame:
        """Allocate reversals of any size to units in FIFO order, returning ``minus_id``, ``plus_id`` and ``allocated``.

        Each positive entry supplies an interval of its key's cumulative quantity and each reversal consumes
        one, so an allocation is the overlap of two intervals. A sweep-line pass finds the overlaps without a
        range join. Any unallocated remainder of a reversal has a null ``plus_id``.
        """
        cumulative_supply = total(F.greatest(F.col(self.quantity), F.lit(0)))
        running_df = with_running_measures(
            self._matchable(),
            self.keys,
            [self.id],
            before={"supplied": cumulative_supply, "left": stock(self.quantity)},
        )
        start = F.when(self._positive, F.col("supplied")).otherwise(
            F.col("supplied") - F.col("left")
        )
        length = F.when(self._positive, F.col("size")).otherwise(
            F.least("size", "left")
        )
        intervals_df = materialize(
            running_df.select(
                *self.keys,
                start.alias("start"),
                (~self._positive).alias("draws"),
                F.struct(
                    F.col(self.id).alias("id"), (start + length).alias("end")
                ).alias("own"),
                (F.col("size") - length).alias("shortfall"),
            )
        )

        row_supply = F.when(~F.col("draws"), F.col("own"))
        row_demand = F.when(F.col("draws"), F.col("own"))
        sweep_df = with_running_measures(
            intervals_df.filter(F.col("own.end") > F.col("start")),
            self.keys,
            ["start", "draws"],
            before={
                "supply": nearest_non_null(row_supply),
                "draw": nearest_non_null(row_demand),
            },
        )
        supply = F.coalesce(row_supply, "supply")
        demand = F.coalesce(row_demand, "draw")
        overlaps_df = sweep_df.filter(
            (supply.end > F.col("start")) & (demand.end > F.col("start"))
        ).select(
            demand.id.alias("minus_id"),
            supply.id.alias("plus_id"),
            (F.least(supply.end, demand.end) - F.col("start")).alias("allocated"),
        )
        return overlaps_df.union(
            intervals_df.filter(F.col("shortfall") > 0).select(
                "own.id", F.lit(None), "shortfall"
            )
        )
