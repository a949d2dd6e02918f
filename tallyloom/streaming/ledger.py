"""Cancellation matching on a stream of production entries or production workbooks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.operators import queues, sheets
from tallyloom.operators.queues import QUEUE_KEYS
from tallyloom.sinks.keyed_table import KeyedTable, Keying
from tallyloom.sources.folders import all_arrivals
from tallyloom.streaming.runner import append_batch, get_checkpoint_dir, start_batches
from tallyloom.workspace import materialize, materialize_and_measure

_RANK = [*QUEUE_KEYS, "rank"]
_ORIGIN = ["file_name", "row_idx"]


def match_batch(
    entries: DataFrame,
    batch_id: int,
    output_dir: str,
    withdrawn_df: DataFrame | None = None,
) -> None:
    """Take a batch of production entries into the saved queues, and bring ``cancellation_mapping`` up to date.

    Each queue of the batch is wound back to its lowest new id and goes on from its state there. So a batch that is in
    order reads one row of ``entries`` per queue, and one row of ``ranks`` per cancellation. A late entry also reads and
    revises what follows it in its own queue. Pairs that change by that are appended to ``mapping_revisions``, for those
    who have already booked them.

    Entries that are ``withdrawn`` leave their queues, which wind back as for a late entry. A stream passes them with
    every batch or with none, since the mapping then has a column of that name to mark what is no cancellation any more.
    """
    spark = entries.sparkSession
    entries_table = KeyedTable(
        spark,
        f"{output_dir}/entries",
        Keying([*QUEUE_KEYS, "id", "sign"], looked_up_by=[*QUEUE_KEYS, "id"]),
    )
    # The queues are committed last, so a retried batch still sees their pre-batch state.
    if entries_table.has_batch(batch_id):
        return
    incoming_df = materialize(queues.get_queue_entries(entries))
    removed_df = (
        None
        if withdrawn_df is None
        else materialize(queues.get_queue_entries(withdrawn_df).exceptAll(incoming_df))
    )
    start_ids_df = (
        (incoming_df if removed_df is None else incoming_df.union(removed_df))
        .groupBy(*QUEUE_KEYS)
        .agg(F.min("id").alias("id"))
    )
    replay_df, reopened_count = None, 0
    if entries_table.exists:
        subsequent_df = entries_table.onward_from(
            start_ids_df, queues.CLOSING_ID
        ).dropna(subset="booked")
        replay_df, reopened_count = materialize_and_measure(
            subsequent_df, F.count_if(F.col("sign") < 0)
        )
    queue_df = materialize(queues.advance_queues(incoming_df, replay_df, removed_df))

    ranks_table = KeyedTable(spark, f"{output_dir}/ranks", Keying(_RANK))
    ranks_table.load(queues.get_ranked_entries(queue_df), batch_id)
    matched_df, unmatched_df = (
        queues.get_ranked_cancellations(queue_df).filter(condition)
        for condition in ("rank IS NOT NULL", "rank IS NULL")
    )
    pairs = matched_df.join(
        ranks_table.matching(matched_df).hint("merge"), _RANK
    ).unionByName(unmatched_df, allowMissingColumns=True)
    mapping_table = KeyedTable(
        spark, f"{output_dir}/cancellation_mapping", Keying(["minus_produce_id"])
    )
    pairs = pairs.select("plus_produce_id", "minus_produce_id")
    if removed_df is not None:
        pairs, queue_df = _with_withdrawn_cancellations(
            pairs, incoming_df, removed_df
        ), queue_df.unionByName(removed_df, allowMissingColumns=True)
    if reopened_count and not mapping_table.has_batch(batch_id):
        pairs = materialize(pairs)
        previous_df = mapping_table.matching(queues.get_ranked_cancellations(replay_df))
        previous_df = previous_df.selectExpr(
            "minus_produce_id", "plus_produce_id AS former_plus_id"
        )
        revised_df = (
            previous_df.hint("merge")
            .join(pairs, "minus_produce_id")
            .filter("NOT former_plus_id <=> plus_produce_id")
        )
        append_batch(revised_df, output_dir, "mapping_revisions", batch_id)
    mapping_table.load(pairs, batch_id)
    entries_table.load(queue_df, batch_id)


def _with_withdrawn_cancellations(
    pairs: DataFrame, incoming_df: DataFrame, removed_df: DataFrame
) -> DataFrame:
    """Append cancellations that were removed and not moved to another queue, as unmatched ``withdrawn`` rows."""
    withdrawn_df = (
        removed_df.filter("sign < 0")
        .select("id")
        .exceptAll(incoming_df.filter("sign < 0").select("id"))
    )
    withdrawn_df = withdrawn_df.selectExpr(
        "id AS minus_produce_id", "true AS withdrawn"
    )
    return pairs.withColumn("withdrawn", F.lit(False)).unionByName(
        withdrawn_df, allowMissingColumns=True
    )


def start_matching(
    entries: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Keep the keyed table ``cancellation_mapping`` current as entries arrive in any order.

    The state lies in tables and not in Spark's state store, which would give all of a standing order to one task.
    """
    projected_df = entries.select("id", "prodorder", "quantity")
    return start_batches(
        projected_df,
        lambda batch_df, batch_id: match_batch(batch_df, batch_id, output_dir),
        output_dir,
        trigger_interval,
    )


def upsert_and_match_batch(rows: DataFrame, batch_id: int, output_dir: str) -> None:
    """Upsert a batch of workbook rows, unique by id, into the keyed table ``pooled_ledger`` and match the changes.

    For each id, the row with the greatest file name and row index takes precedence, regardless of arrival order.
    A duplicate of an existing entry affects no queue. A row that changes an entry's order or quantity withdraws the
    previous version and is logged in ``restated_entries``.
    """
    ledger_table = KeyedTable(
        rows.sparkSession,
        f"{output_dir}/pooled_ledger",
        Keying(["id"], latest_by=_ORIGIN),
    )
    # The ledger is committed last, so a retried batch detects the same changes.
    if ledger_table.has_batch(batch_id):
        return
    rows = rows.select("id", *_ORIGIN, "prodorder", "quantity")
    changes_df = materialize(
        queues.find_restatements(
            rows,
            ledger_table.matching(rows) if ledger_table.exists else rows.limit(0),
            _ORIGIN,
        )
    )
    restated_df = changes_df.filter(F.isnotnull("former"))
    append_batch(restated_df, output_dir, "restated_entries", batch_id)
    match_batch(changes_df, batch_id, output_dir, restated_df.select("id", "former.*"))
    ledger_table.load(rows, batch_id)


def start_workbook_matching(
    files_df: DataFrame,
    output_dir: str,
    sheet: str = sheets.PRODUCTION_SHEET_NAME,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Keep ``cancellation_mapping`` current as overlapping production workbooks arrive in any order.

    Bad files and rows are listed once in ``quarantine/production_sheets``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = all_arrivals(batch_df, get_checkpoint_dir(output_dir), batch_id)
        valid_df, rejected_df = sheets.production_rows(
            batch_df.drop("received_at"), sheet, pooled=True
        )
        append_batch(rejected_df, output_dir, "quarantine/production_sheets", batch_id)
        upsert_and_match_batch(valid_df, batch_id, output_dir)

    return start_batches(files_df, process_batch, output_dir, trigger_interval)
