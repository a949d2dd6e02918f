"""Persisted state for incremental FIFO matching, which can be resumed from or rolled back to any entry.

A *queue* holds all entries with the same production order and size, ordered by ``id``. Each row stores its ``sign``,
the number of earlier positive entries (``booked``) and how many of those were already cancelled (``taken``). A positive
entry has rank ``booked``, and a cancellation matches rank ``taken`` if that entry exists. Every queue ends with a
closing row, a sentinel with sign 0 that holds its current state.

Applying new entries requires only the rows from their lowest id onward. For in-order entries that is just the closing
row, regardless of the queue's length or its number of open entries. Entries are retracted in the same way; a retracted
entry's row remains as a tombstone without counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.running import with_running_measures, stock, total
from tallyloom.workspace import materialize_and_measure

QUEUE_KEYS = ["prodorder", "size"]
CLOSING_ID = 2**63 - 1


def get_queue_entries(ledger_df: DataFrame) -> DataFrame:
    """Return the matchable entries of a production ledger with their queue keys and ``sign``."""
    matchable_df = ledger_df.filter("prodorder IS NOT NULL AND quantity != 0")
    return matchable_df.selectExpr(
        "prodorder", "abs(quantity) AS size", "id", "int(sign(quantity)) AS sign"
    )


def advance_queues(
    new_df: DataFrame,
    replay_df: DataFrame | None,
    retracted_df: DataFrame | None = None,
) -> DataFrame:
    """Recompute each queue affected by ``new_df`` or ``retracted_df``, from its lowest affected id onward.

    ``replay_df`` holds the persisted rows from those ids onward, which the result replaces. Redelivered entries are
    deduplicated.
    """
    rows_df = new_df.withColumns(
        {"booked": F.lit(None).cast("long"), "taken": F.lit(None).cast("long")}
    )
    rows_df = rows_df if replay_df is None else rows_df.unionByName(replay_df)
    # Neither count ever decreases, so their minimums give the state before the first row.
    booked, taken = (F.coalesce(F.min(name), F.lit(0)) for name in ("booked", "taken"))
    opening_df = rows_df.groupBy(*QUEUE_KEYS).agg(
        booked.alias("supplied"), (booked - taken).alias("change")
    )
    closing_df = new_df.withColumns({"id": F.lit(CLOSING_ID), "sign": F.lit(0)})
    entries_df = rows_df.select(new_df.columns).union(closing_df).distinct()
    if retracted_df is not None:
        entries_df = entries_df.join(
            retracted_df.hint("merge"), new_df.columns, "left_anti"
        )
    entries_df = entries_df.selectExpr(
        "*", "greatest(sign, 0) AS supplied", "sign AS change", "sign = 0 AS closes"
    )

    deltas_df, row_count = materialize_and_measure(
        entries_df.unionByName(opening_df, allowMissingColumns=True), F.count("*")
    )
    measures = {"booked": total("supplied"), "waiting": stock("change")}
    running_df = with_running_measures(
        deltas_df, QUEUE_KEYS, ["id", "closes"], before=measures, row_count=row_count
    ).dropna(subset="id")
    return running_df.selectExpr(*new_df.columns, "booked", "booked - waiting AS taken")


def find_restatements(
    incoming_df: DataFrame, existing_df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return incoming rows that are new or changed, with the existing row as ``former`` (null for a new id).

    Both inputs must have one row per id. An incoming row is ignored if it is older according to ``order_by``, or if
    its production order and quantity are unchanged.
    """
    record = F.struct(*order_by, "prodorder", "quantity")
    former = F.col("former")
    has_changed = (F.col("prodorder") != former["prodorder"]) | (
        F.col("quantity") != former["quantity"]
    )
    joined_df = incoming_df.join(
        existing_df.select("id", record.alias("former")).hint("merge"), "id", "left"
    )
    return joined_df.filter(former.isNull() | ((record > former) & has_changed))


def get_ranked_entries(state_df: DataFrame) -> DataFrame:
    """Return the positive entries in the queue state as ``plus_produce_id`` with their ``rank``."""
    return state_df.filter("sign > 0").selectExpr(
        *QUEUE_KEYS, "booked AS rank", "id AS plus_produce_id"
    )


def get_ranked_cancellations(state_df: DataFrame) -> DataFrame:
    """Return the cancellations in the queue state as ``minus_produce_id`` with the ``rank`` they match, or null."""
    rank_expr = "if(taken < booked, taken, NULL) AS rank"
    return state_df.filter("sign < 0").selectExpr(
        *QUEUE_KEYS, rank_expr, "id AS minus_produce_id"
    )


def summarize_open_production(state_df: DataFrame) -> DataFrame:
    """Return open and cancelled entry counts and quantities per production order, using the closing rows."""
    counts = {"open": F.col("booked") - F.col("taken"), "cancelled": F.col("taken")}
    agg_exprs = (
        F.sum(count * weight).alias(f"{status}_{metric}")
        for status, count in counts.items()
        for metric, weight in (("entries", 1), ("quantity", F.col("size")))
    )
    return state_df.filter("sign = 0").groupBy("prodorder").agg(*agg_exprs)
