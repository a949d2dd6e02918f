"""Detect evaluation benchmark contamination in training text.

Each task splits its documents into shards, builds a word-level FM-index per shard, and searches it for every benchmark
window (word n-gram). The corpus is never shuffled, and words are matched exactly rather than by hash.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    make_text_udf,
    with_struct_fields,
)
from tallyloom.llm.fm_index import FMIndex
from tallyloom.llm.words import ALPHANUMERIC, Words, word_char_spans
from tallyloom.operators.running import with_running_measures, total
from tallyloom.workspace import materialize_and_measure

WINDOW_WORDS = 13

_SPANS_TYPE = "array<struct<start_word: bigint, end_word: bigint, start_char: bigint, end_char: bigint>>"
_RESULT_SCHEMA = (
    f"n_words bigint, n_hit bigint, spans {_SPANS_TYPE}, item_ids array<string>"
)
# Terminates each document in the index so that matches cannot cross documents. Words use higher symbols.
_BOUNDARY_SYMBOL = 1
_SHARD_BYTES_RANGE = 2 << 20, 16 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = 5,
    shard_bytes: int | None = None,
    block_bytes: int = 16 << 20,
    text: str = "text",
) -> DataFrame:
    """Annotate each row with the overlap between its full text and the ``benchmark`` items (``item_id``, ``text``).

    Words are alphanumeric, with A-Z lowercased. A window is ``window_words`` consecutive words of an item, or the
    whole item if it is shorter. ``n_hit`` counts how many of a text's ``n_words`` are covered by a matching window.
    ``spans`` holds the merged matches as zero-based, end-exclusive word and code point ranges. ``item_ids`` lists the
    matching items as sorted, distinct strings. A text is ``contaminated`` if it has hits and they cover at least
    ``min_hit_percent`` of its words.

    The benchmark is broadcast in blocks of about ``block_bytes``, which executors store on disk. A task indexes each
    shard once and searches it one block at a time. A shard holds ``shard_bytes`` of text (by default the benchmark
    size, clamped to 2-16 MB) or a single longer text. Neither size affects the result.

    Null or wordless texts, on either side, produce no hits. Items with the same id count as one item, and a null id is
    treated as ''. Duplicate rows are kept, and empty input produces empty output. Other columns pass through, including
    nulls, but result columns overwrite existing columns of the same name.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    items, total_bytes = _deduplicate_items(benchmark)
    broadcast = documents.sparkSession.sparkContext.broadcast
    blocks = [
        broadcast(_build_windows(block, window_words))
        for block in _iter_item_blocks(items, total_bytes, block_bytes)
    ]
    search_udf = make_text_udf(
        partial(_search_shard, blocks),
        _RESULT_SCHEMA,
        shard_bytes or int(np.clip(total_bytes, *_SHARD_BYTES_RANGE)),
    )
    hits = F.col("n_hit")
    is_contaminated = (hits > 0) & (100 * hits >= min_hit_percent * F.col("n_words"))
    return with_struct_fields(documents, search_udf(text)).withColumn(
        "contaminated", is_contaminated
    )


def redact_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each of the ``spans`` from :func:`find_contamination` with ``replacement``. Null text stays null."""
    starts = F.array_prepend(spans["end_char"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start_char"], F.length(text).cast("long"))
    segments = F.zip_with(
        starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
    )
    return F.when(text.isNotNull(), F.array_join(segments, replacement))


def _deduplicate_items(benchmark: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct items with non-null text, each with its ``size`` in bytes, and their total size."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items = benchmark.filter("text is not null").select(item_id, "text").distinct()
    sized_items = items.withColumn(
        "size", F.octet_length("text") + F.octet_length("item_id") + 1
    )
    sized_items, total_bytes = materialize_and_measure(sized_items, F.sum("size"))
    return sized_items, total_bytes or 0


def _iter_item_blocks(
    items: DataFrame, total_bytes: int, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the items in one or more blocks. A block may exceed ``block_bytes`` by less than one item."""
    items = items.withColumns({"all": F.lit(0), "text_hash": F.xxhash64("text")})
    with_offsets = with_running_measures(
        items, ["all"], ["text_hash", "item_id"], before={"start": total("size")}
    )
    for start in range(0, total_bytes or 1, block_bytes):
        yield with_offsets.filter(
            F.col("start").between(start, start + block_bytes - 1)
        ).select("item_id", "text").toArrow()


def _build_windows(items: pa.Table, window_words: int) -> dict:
    """Tokenize the items and return their words along with the start, length and item of each window."""
    words = Words.of(items["text"].combine_chunks(), ALPHANUMERIC)
    lengths = words.spread(np.minimum(words.counts, window_words))
    starts = np.flatnonzero(words.remaining() >= lengths)
    return {
        "vocabulary": words.vocabulary,
        "ids": words.ids.astype(np.int32),
        "starts": starts.astype(np.int32),
        "lengths": lengths[starts].astype(np.int32),
        "items": words.spread(np.arange(len(items), dtype=np.int32))[starts],
        "item_ids": items["item_id"].combine_chunks().cast(pa.string()),
    }


def _search_shard(blocks: Sequence[Broadcast], texts: pa.Array) -> dict:
    """Index one shard and search it for the windows in every benchmark block."""
    words = Words.of(texts, ALPHANUMERIC)
    index = FMIndex(
        np.insert(words.ids + _BOUNDARY_SYMBOL + 1, words.offsets[1:], _BOUNDARY_SYMBOL)
    )
    text_offsets = lengths_to_offsets(words.counts + 1)
    # For each word position, track the end of the longest match that starts there.
    ends = np.zeros(text_offsets[-1], np.int64)
    item_ids = [set() for _ in range(len(texts))]
    for block in blocks:
        starts, lengths, matches = _find_occurrences(
            block.value, index, words.vocabulary, text_offsets
        )
        np.maximum.at(ends, starts, starts + lengths)
        for text_idx, item_id in zip(*matches.to_pydict().values()):
            item_ids[text_idx].add(item_id)
        if len(blocks) > 1:
            # Evict the cached broadcast value, or the worker would end up holding the whole benchmark in memory.
            vars(block).pop("_value", None)
    spans = _merge_spans(texts, text_offsets, np.flatnonzero(ends), ends[ends > 0])
    return {
        "n_words": words.counts,
        "n_hit": [
            sum(end - start for start, end, _, _ in text_spans) for text_spans in spans
        ],
        "spans": spans,
        "item_ids": list(map(sorted, item_ids)),
    }


def _find_occurrences(
    windows: dict, index: FMIndex, vocabulary: pa.Array, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Return the start and length of each window match in a shard, and the distinct (``text``, ``item_id``) pairs."""
    symbols = (
        pc.add(pc.index_in(windows["vocabulary"], vocabulary), _BOUNDARY_SYMBOL + 1)
        .fill_null(0)
        .to_numpy()
    )
    first_rows, counts = index.search(
        symbols[windows["ids"]], windows["starts"], windows["lengths"]
    )
    matched = np.flatnonzero(counts)
    # Identical windows map to the same index rows, so deduplicate them and locate each phrase only once.
    phrase_keys = np.stack(
        [first_rows[matched], counts[matched], windows["lengths"][matched]]
    )
    (first_rows, counts, lengths), window_phrases = np.unique(
        phrase_keys, axis=1, return_inverse=True
    )
    starts = index.locate(concat_ranges(first_rows, counts))
    phrases = np.repeat(np.arange(len(counts)), counts)

    text_phrases = _distinct_table(
        text=np.searchsorted(text_offsets, starts, "right") - 1, phrase=phrases
    )
    item_phrases = _distinct_table(
        item_id=windows["item_ids"].take(windows["items"][matched]),
        phrase=window_phrases,
    )
    joined = text_phrases.join(
        item_phrases, "phrase", join_type="inner", use_threads=False
    )
    return (
        starts,
        lengths[phrases],
        _distinct_table(text=joined["text"], item_id=joined["item_id"]),
    )


def _distinct_table(**columns) -> pa.Table:
    return pa.table(columns).group_by(list(columns), use_threads=False).aggregate([])


def _merge_spans(
    texts: pa.Array, text_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[list[tuple]]:
    """Merge a shard's overlapping or adjacent matches into per-text spans with word and code point offsets."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    starts = np.append(starts[:1], starts[gaps + 1])
    ends = np.append(ends[gaps], ends[-1:])
    span_offsets = np.searchsorted(starts, text_offsets)
    spans = [[] for _ in range(len(texts))]
    for text_idx in np.flatnonzero(np.diff(span_offsets)):
        span_slice = slice(span_offsets[text_idx], span_offsets[text_idx + 1])
        start_words = starts[span_slice] - text_offsets[text_idx]
        end_words = ends[span_slice] - text_offsets[text_idx]
        char_spans = word_char_spans(texts[text_idx].as_buffer().to_pybytes())
        spans[text_idx] = list(
            zip(
                start_words,
                end_words,
                char_spans[start_words, 0],
                char_spans[end_words - 1, 1],
            )
        )
    return spans
