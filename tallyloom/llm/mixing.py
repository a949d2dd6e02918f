"""Mix sources to target weights with systematic sampling, using only native Spark expressions.

Planning uses only ids and sizes; texts are not shuffled until the plan is applied. Neither a source's documents nor
the list of sources has to fit in a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.batches import temp_column_name
from tallyloom.llm.words import NOT_SPACE
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.running import with_running_measures, total
from tallyloom.workspace import materialize, materialize_and_measure

# Decimal addition is exact, so prefix sums do not depend on how a source is split into slices.
_DECIMAL_TYPE = "decimal(18,12)"
_MIN_SLICE_ROWS = 32


def plan_mix(
    documents: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document (``doc_id``, ``source``, ``text``) to include in a training mix.

    The mix has ``share`` times the word count of the corpus. ``weights`` is either a mapping from source to weight,
    defaulting to 0, or a sequence assigned cyclically to the sources in code point order, nulls last. Each source's
    ``target`` is capped at ``max_epochs`` times its ``source_size``, and the excess is redistributed to the other
    sources by weight.

    A document's expected number of copies is its source's ``target / source_size``. The running sum of these values
    starts at a random offset per source, and a document gets one copy for each integer boundary its value crosses.
    Documents are ordered by ``size``, with ties broken randomly, so each source deviates from its target by less than
    its longest document. For a given seed, the plan is deterministic regardless of partitioning.

    Null or empty text has size 0, and a source with no words gets no copies. Null sources form their own group. Rows
    with the same id, source and ``text_hash`` (compared null-safely) are treated as one document with their sizes
    summed. Other columns are ignored, and empty input gives empty output.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, share, max_epochs) < 0:
        raise ValueError(
            "Give at least one weight, and no negative weight, share or number of epochs."
        )
    word_count = F.coalesce(F.regexp_count("text", F.lit(f"{NOT_SPACE}+")), F.lit(0))
    group_keys = (
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        _source_key(F.col("source")).alias("key"),
    )
    sizes_df = materialize(
        documents.groupBy(*group_keys).agg(F.sum(word_count).alias("size"))
    )

    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets_df = _targets(sizes_df, weights, share, max_epochs).withColumn(
        "expected", sampling_rate.cast(_DECIMAL_TYPE)
    )
    rates_df = join_lookup(sizes_df, targets_df, ["key"]).withColumn(
        "lot", F.xxhash64(F.lit(seed), "doc_id", "text_hash")
    )
    rates_df, row_count = materialize_and_measure(rates_df, F.count("*"))
    cumulative_df = with_running_measures(
        rates_df,
        ["key"],
        ["size", "lot", "doc_id", "text_hash"],
        before={"expected_before": total("expected")},
        row_count=row_count,
        min_slice_rows=_MIN_SLICE_ROWS,
    )
    start = F.col("expected_before") + (
        F.pmod(F.xxhash64(F.lit(seed), "key"), 10**9) / 10**9
    ).cast(_DECIMAL_TYPE)
    copies = (F.floor(start + F.col("expected")) - F.floor(start)).cast("int")
    source = F.when(F.col("key") != _source_key(F.lit(None)), F.substr("key", F.lit(2)))
    plan = cumulative_df.withColumns({"source": source, "copies": copies})
    return plan.select(
        "doc_id", "source", "text_hash", "size", "source_size", "target", "copies"
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each row of ``documents`` once per copy planned by :func:`plan_mix`, keeping the input columns."""
    key_col = temp_column_name()
    copies_col = temp_column_name()
    join_key = F.struct(
        "doc_id", "source", F.xxhash64("text").alias("text_hash")
    ).alias(key_col)
    sampled_df = (
        plan.filter("copies > 0")
        .select(F.struct("doc_id", "source", "text_hash"), "copies")
        .toDF(key_col, copies_col)
    )
    joined_df = documents.select("*", join_key).join(sampled_df.hint("merge"), key_col)
    return joined_df.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(key_col, copies_col)


def _source_key(source: Column) -> Column:
    """Encode a source name as a non-null key that sorts by code point, nulls last."""
    return F.coalesce(F.concat(F.lit("+"), source), F.lit("-"))


def _targets(
    sizes_df: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    share: float,
    max_epochs: int,
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target`` using weighted water-filling.

    Repeatedly redistributing the excess converges to ``min(cap, level * weight)`` for each source, with one shared
    level. Sources saturate in order of ``cap / weight``, so the level is the maximum obtained by capping any prefix of
    the sources in that order.
    """
    sources_df = (
        sizes_df.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("all", F.lit(0))
    )
    sources_df, corpus_stats = materialize_and_measure(
        sources_df, F.struct(F.count("*"), F.sum("source_size"))
    )
    num_sources, total_words = corpus_stats
    if isinstance(weights, Mapping):
        map_args = (
            arg
            for name, weight in weights.items()
            for arg in (_source_key(F.lit(name)), F.lit(weight))
        )
        weight = F.coalesce(F.try_element_at(F.create_map(*map_args), "key"), F.lit(0))
    else:
        sources_df = with_running_measures(
            sources_df,
            ["all"],
            ["key"],
            before={"place": total(F.lit(1))},
            row_count=num_sources,
        )
        weight = F.get(
            F.lit(list(weights)), (F.col("place") % len(weights)).cast("int")
        )

    cap = F.col("source_size") * max_epochs
    sources_df = sources_df.withColumn("weight", weight.cast("decimal(28,12)"))
    cumulative_df = with_running_measures(
        sources_df.filter("weight > 0").withColumn(
            "full_at", cap.cast("double") / F.col("weight")
        ),
        ["all"],
        ["full_at", "key"],
        before={"capped": total(cap)},
        after={"later_weight": total("weight")},
        row_count=num_sources,
    )
    remaining_budget = float(share * (total_words or 0)) - F.col("capped")
    level = cumulative_df.agg(
        F.max(
            remaining_budget / (F.col("weight").cast("double") + F.col("later_weight"))
        )
    ).first()[0]
    return sources_df.select(
        "key",
        "source_size",
        F.least(cap, F.col("weight") * (level or 0.0)).alias("target"),
    )
