"""Measure how term distributions diverge between the sources of a language, and find each source's distinctive terms.

Texts are first deduplicated within each language, so each is tokenized once and then weighted by its copy count in
each source. Sources are compared by the triangular discrimination of their smoothed term shares (relative frequencies).
Values are fixed-point integers in billionths, so the result is exact and independent of partitioning.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.batches import (
    get_text_buffer,
    lengths_to_offsets,
    concat_ranges,
    chunk_slices,
    split_text_batches,
)
from tallyloom.llm.words import Words, build_byte_classes
from tallyloom.operators.joins import Lookup, join_lookup
from tallyloom.operators.keyed import top_n_per_key
from tallyloom.workspace import repartition_for_fan_out, materialize_to_parquet

# ASCII letters and all non-ASCII characters.
LETTERS = build_byte_classes(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]")
SCALE = 1_000_000_000
PSEUDO_COUNT = 2

_GROUP = ["lang", "source"]
_TERM = ["lang", "term"]
_SPLIT_AT_ONCE_BYTES = 2 << 20
_SUMMED_AT_ONCE_BYTES = 24 << 20


def distinct_texts(documents: DataFrame) -> DataFrame:
    """Deduplicate ``text`` within each ``lang``, recording its count per source in ``copies``.

    Texts are compared by SHA-256. Duplicates are aggregated before the shuffle, so a heavily duplicated text does not
    become a hot key.
    """
    key = ["lang", "digest"]
    hashed = _fill_nulls(documents).withColumn("digest", F.unhex(F.sha2("text", 256)))
    source_counts = hashed.groupBy(*key, "source").count()
    copies = source_counts.groupBy(*key).agg(
        F.collect_list(F.struct("source", "count")).alias("copies")
    )
    texts = hashed.groupBy(*key).agg(F.first("text").alias("text"))
    return texts.join(copies.hint("merge"), key).drop("digest")


def compute_term_counts(
    documents: DataFrame, min_documents: int = 10, count_copies: bool = True
) -> DataFrame:
    """Return each ``term``'s ``count`` per ``lang`` and ``source`` that uses it, and its language-wide ``lang_count``.

    Terms are runs of letters, with A-Z lowercased. Only terms found in at least ``min_documents`` documents of their
    language are kept. If ``count_copies`` is false, a text counts once per source that contains it.
    """
    texts = distinct_texts(documents)
    if not count_copies:
        texts = texts.withColumn(
            "copies",
            F.transform("copies", lambda entry: entry.withField("count", F.expr("1L"))),
        )
    schema = "lang string, source string, term binary, count bigint, documents bigint"
    # Each task pre-aggregates its texts, so one shuffle serves both the per-source and per-language sums.
    partial_counts = texts.mapInArrow(_count_terms, schema).repartition(*_TERM)
    counts = partial_counts.groupBy(*_TERM, "source").agg(
        *(F.sum(name).alias(name) for name in ("count", "documents"))
    )
    lang_totals = {
        f"lang_{name}": F.sum(name).over(Window.partitionBy(*_TERM))
        for name in ("count", "documents")
    }
    frequent_terms = counts.withColumns(lang_totals).filter(
        F.col("lang_documents") >= min_documents
    )
    return frequent_terms.select(
        *_GROUP, F.col("term").cast("string"), "count", "lang_count"
    )


def compute_source_divergence(
    documents: DataFrame,
    min_documents: int = 10,
    top_terms: int = 10,
    count_copies: bool = True,
) -> DataFrame:
    """Compare every pair of sources within a ``lang``, and list each ``source``'s most overrepresented terms.

    Given a language's vocabulary of V retained terms, a term with count c out of N has the share
    p = 1 + floor(SCALE * (c + 2) / (N + 2V)). The divergence of shares p and q is floor((p - q) ** 2 / (p + q)).
    Where ``part`` is 'pair', ``item`` is another source and ``value`` is the divergence summed over the vocabulary.
    Where it is 'term', ``item`` is a term with a higher share in the source than in its language, limited to the first
    ``top_terms``. ``rank`` starts at 1 and orders by descending value, with ties broken by the item's UTF-8 bytes.

    A null text, language or source is treated as ''. Sources with no terms are still compared, and a language with no
    terms yields values of 0. Texts are never truncated, and duplicate rows are counted each time. Other columns are
    ignored, and empty input produces empty output.

    A single heavily duplicated text can dominate a source's divergence. Set ``count_copies`` to false to ignore exact
    duplicates within each source and see how much divergence would remain after deduplication.
    """
    counts = materialize_to_parquet(
        compute_term_counts(documents, min_documents, count_copies)
    )
    source_stats = Lookup.of(_source_stats(documents, counts))
    shares = join_lookup(counts, source_stats, _GROUP).withColumn(
        "share", _smoothed_share("count", "tokens")
    )
    rank_order = [F.desc("value"), "item"]

    pairs = _pairwise_divergence(shares, source_stats)
    pairs = pairs.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*_GROUP).orderBy(*rank_order))
    )
    overrepresented = shares.withColumn(
        "usual", _smoothed_share("lang_count", "lang_tokens")
    ).filter("share > usual")
    terms = overrepresented.select(
        *_GROUP,
        F.col("term").alias("item"),
        _triangular_discrimination("share", "usual").alias("value"),
    )
    parts = {"pair": pairs, "term": top_n_per_key(terms, _GROUP, rank_order, top_terms)}
    return DataFrame.union(
        *(
            df.select(*_GROUP, F.lit(part).alias("part"), "item", "value", "rank")
            for part, df in parts.items()
        )
    )


def _fill_nulls(documents: DataFrame) -> DataFrame:
    return documents.selectExpr(
        *(f"coalesce(string({name}), '') as {name}" for name in (*_GROUP, "text"))
    )


def _smoothed_share(count: str, tokens: str) -> Column:
    """Compute an additively smoothed share. Multiply as decimal, as ten billion occurrences would overflow a long."""
    scaled = f"cast({count} + {PSEUDO_COUNT} as decimal(19, 0)) * {SCALE}"
    return F.expr(
        f"1 + {scaled} div greatest({tokens} + {PSEUDO_COUNT} * lang_terms, 1)"
    )


def _triangular_discrimination(one: str, other: str) -> Column:
    return F.expr(f"({one} - {other}) * ({one} - {other}) div ({one} + {other})")


def _source_stats(documents: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each source's retained ``tokens``, its language's totals, and its share for an absent term (``lacks``)."""
    source_totals = counts.groupBy(*_GROUP).agg(F.sum("count").alias("tokens"))
    term_totals = counts.groupBy(*_TERM).agg(F.sum("count").alias("count"))
    lang_totals = term_totals.groupBy("lang").agg(
        F.sum("count").alias("lang_tokens"), F.count("*").alias("lang_terms")
    )
    sources = (
        _fill_nulls(documents)
        .select(*_GROUP)
        .distinct()
        .join(source_totals.hint("merge"), _GROUP, "left")
    )
    return (
        join_lookup(sources, lang_totals, ["lang"], "left")
        .fillna(0)
        .withColumn("lacks", _smoothed_share("0", "tokens"))
    )


def _pairwise_divergence(shares: DataFrame, source_stats: Lookup) -> DataFrame:
    """Sum the divergence for every pair of sources in a language, without generating rows for absent terms.

    Start from a baseline in which every term is absent from both sources. Then correct for each source's terms as if
    they were absent from the other, grouping terms with equal shares. Only terms present in both need a per-term join.
    """

    def alias_as_other(df: DataFrame, *extra_cols: str) -> DataFrame:
        return df.selectExpr(*extra_cols, "source as item", "lacks as other_lacks")

    both_absent = _triangular_discrimination("lacks", "other_lacks")
    one_sided_delta = _triangular_discrimination("share", "other_lacks") - both_absent
    histogram = shares.groupBy(*_GROUP, "lang_terms", "lacks", "share").agg(
        F.count("*").alias("terms")
    )
    histogram = histogram.unionByName(
        source_stats.rows.select(*_GROUP, "lang_terms", "lacks"),
        allowMissingColumns=True,
    )
    other_sources = source_stats.reshaped(lambda df: alias_as_other(df, "lang"))
    baseline = F.when(
        F.col("source") < F.col("item"), F.col("lang_terms") * both_absent
    ).otherwise(0)
    one_sided = join_lookup(
        repartition_for_fan_out(histogram, *_GROUP, "share"), other_sources, ["lang"]
    ).filter("source != item")
    one_sided = one_sided.select(
        *_GROUP,
        "item",
        F.coalesce(F.col("terms") * one_sided_delta, baseline).alias("value"),
    )

    source_terms = repartition_for_fan_out(
        shares.select(*_TERM, "source", "lacks", "share"), *_TERM
    )
    common_terms = source_terms.join(
        alias_as_other(source_terms, *_TERM, "share as other_share").hint("merge"),
        _TERM,
    ).filter("source < item")
    correction = (
        _triangular_discrimination("share", "other_share")
        - _triangular_discrimination("lacks", "other_share")
        - one_sided_delta
    )
    grouped_pairs = one_sided.union(
        common_terms.select(*_GROUP, "item", correction)
    ).groupBy(
        "lang",
        F.least("source", "item").alias("source"),
        F.greatest("source", "item").alias("item"),
    )
    symmetric_pairs = F.expr(
        "array(struct(source, item), struct(item as source, source as item))"
    )
    return grouped_pairs.agg(F.sum("value").alias("value")).select(
        "lang", F.inline(symmetric_pairs), "value"
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's weighted count and document frequency per language and source, given deduplicated texts."""
    for batch in split_text_batches(batches, _SUMMED_AT_ONCE_BYTES):
        copies = batch["copies"].flatten()
        source_counts = batch["copies"].value_lengths().to_numpy()
        langs = batch["lang"].dictionary_encode()
        sources = copies.field("source").dictionary_encode()
        group_keys = (
            np.repeat(langs.indices.to_numpy(), source_counts).astype(np.int64) << 32
            | sources.indices.to_numpy()
        )
        weights = copies.field("count").to_numpy()
        copy_offsets = lengths_to_offsets(source_counts)

        partial_counts = []
        for chunk in chunk_slices(
            lengths_to_offsets(
                np.diff(get_text_buffer(batch["text"])[1]) * source_counts
            ),
            _SPLIT_AT_ONCE_BYTES,
        ):
            copy_slice = slice(copy_offsets[chunk.start], copy_offsets[chunk.stop])
            partial_counts.append(
                _count_weighted_terms(
                    batch["text"][chunk],
                    source_counts[chunk],
                    group_keys[copy_slice],
                    weights[copy_slice],
                )
            )
        totals = _sum_counts(pa.concat_tables(partial_counts)).sort_by("group")
        for out_batch in totals.to_batches(1 << 16):
            lang_ids, source_ids = np.divmod(out_batch["group"].to_numpy(), 1 << 32)
            columns = [
                langs.dictionary.take(lang_ids),
                sources.dictionary.take(source_ids),
                *out_batch.columns[1:],
            ]
            yield pa.record_batch(columns, [*_GROUP, *out_batch.column_names[1:]])


def _count_weighted_terms(
    texts: pa.Array,
    source_counts: np.ndarray,
    group_keys: np.ndarray,
    weights: np.ndarray,
) -> pa.Table:
    """Tokenize each text once and count its terms for each of the ``source_counts`` groups that contain it."""
    words = Words.of(texts, LETTERS)
    keys, counts = np.unique(
        words.spread(np.arange(len(texts)) << 32) | words.ids, return_counts=True
    )
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << 32)
    lengths = np.repeat(np.diff(offsets), source_counts)
    indices = concat_ranges(np.repeat(offsets[:-1], source_counts), lengths)
    weights = np.repeat(weights, lengths)
    columns = [
        np.repeat(group_keys, lengths),
        keys[indices].astype(np.int32),
        counts[indices] * weights,
        weights,
    ]
    totals = _sum_counts(pa.table(columns, ["group", "term", "count", "documents"]))
    return totals.set_column(
        1, "term", words.vocabulary.cast(pa.binary()).take(totals["term"])
    )


def _sum_counts(counts: pa.Table) -> pa.Table:
    totals = counts.group_by(["group", "term"], use_threads=False).aggregate(
        [("count", "sum"), ("documents", "sum")]
    )
    return totals.rename_columns(counts.column_names)
