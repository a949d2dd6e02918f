"""Quality filtering using heuristic rules and a score of similarity to trusted text relative to the raw corpus.

The score is the importance weight from Xie et al., "Data Selection for Language Models via Importance Resampling"
(2023): the log ratio of two multinomials over hashed n-grams. Here it is averaged per n-gram and compared with a fixed
threshold, so the decision is deterministic and independent of text length.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.batches import (
    segment_sums,
    make_text_udf,
    split_text_batches,
    with_struct_fields,
)
from tallyloom.llm.words import (
    WHITESPACE_DELIMITED,
    WITH_PUNCTUATION,
    Words,
    hash_bytes,
    hash_pairs,
)

SYMBOL_CHARS = b"#*$%&|<>"

# Bytes excluded when counting code points in words: ASCII whitespace and UTF-8 continuation bytes.
_NON_WORD_CHAR_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
# Sentinel hash for a token equal to the previous one, so consecutive repeats are detected regardless of the word.
_REPEAT_MARKER = 1
_NUM_STRIPES = 256
# Weights are quantized to this many steps per unit so that sums are exact regardless of task completion order.
_WEIGHT_STEPS = 16
_METRICS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, log_ratio double"


@dataclass(frozen=True)
class QualityModel:
    """Hashed n-gram model that stores each bucket's log probability ratio of trusted text to the raw corpus."""

    log_ratios: Broadcast

    def judge(
        self,
        documents: DataFrame,
        min_log_ratio: float = -0.3,
        min_words: int = 50,
        max_repeat_percent: int = 50,
        text_col: str = "text",
    ) -> DataFrame:
        """Add quality metrics, computed over the full text, and filter flags to every row. Does not shuffle.

        Words are delimited by ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (code points in words),
        ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words in a
        trigram that occurs more than once in the text) and ``log_ratio`` (the mean over its n-grams, in nats).
        ``base_failed`` is true for texts with fewer than ``min_words`` words or more than ``max_repeat_percent``
        percent repeated words. ``kept`` is true for other texts that score at least ``min_log_ratio``. The default
        rejects texts whose typical n-gram is about 25% less frequent in trusted text than in the corpus.

        All metrics are 0 for null or empty text. Identical texts get the same result, duplicate rows are preserved, and
        empty input yields empty output. Other columns pass through, including nulls, unless a result column with the
        same name overwrites them.
        """
        metrics_df = with_struct_fields(
            documents,
            make_text_udf(
                partial(_compute_quality_metrics, self.log_ratios), _METRICS_SCHEMA
            )(text_col),
        )
        n_words = F.col("n_words")
        base_failed = (n_words < min_words) | (
            100 * F.col("n_repeat_words") > max_repeat_percent * n_words
        )
        return metrics_df.withColumns(
            {
                "base_failed": base_failed,
                "kept": ~base_failed & (F.col("log_ratio") >= min_log_ratio),
            }
        )


def fit_quality_model(
    corpus: DataFrame,
    trusted: DataFrame,
    buckets: int = 1 << 16,
    smoothing: float = 4.0,
    trusted_weight: str | None = None,
) -> QualityModel:
    """Fit a model from the unigram and bigram counts of ``text`` in the raw ``corpus`` and the ``trusted`` target.

    Tokens are case-sensitive words and runs of punctuation. Each task emits one count per bucket, and the model has
    ``buckets`` parameters regardless of corpus size. The larger dataset's counts are scaled to match the smaller one,
    and ``smoothing`` is added to both so that rare buckets are neutral. Null texts are ignored, and duplicate rows are
    counted each time. If either dataset has no tokens, all log ratios are 0 and only the heuristic rules apply.

    If the target is sampled or deduplicated, set ``trusted_weight`` to the column holding the number of rows that each
    row represents (null counts as zero). Otherwise a high-quality text would look rare in the target just because it
    has many duplicates in the corpus. Only the relative weights matter.
    """
    weight = F.lit(1.0)
    if trusted_weight:
        trusted = trusted.filter(F.col(trusted_weight) > 0)
        weight = F.col(trusted_weight) / (
            trusted.agg(F.min(trusted_weight)).first()[0] or 1
        )
    counts = np.stack(
        [
            _count_ngram_buckets(trusted, weight, buckets),
            _count_ngram_buckets(corpus, F.lit(1.0), buckets),
        ]
    )
    totals = counts.sum(axis=1, keepdims=True)
    trusted_counts, corpus_counts = (
        counts * (totals.min() / np.maximum(totals, 1)) + smoothing
    )
    return QualityModel(
        corpus.sparkSession.sparkContext.broadcast(
            np.log(trusted_counts / corpus_counts)
        )
    )


def _ngram_buckets(tokens: Words, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each token and of the bigram that ends at that token."""
    hashes = hash_bytes(tokens.vocabulary)[tokens.ids]
    hashes[hashes == tokens.shifted(hashes)] = _REPEAT_MARKER
    return (
        hashes % buckets,
        (hash_pairs(tokens.shifted(hashes), hashes) >> 32) % buckets,
    )


def _count_ngram_buckets(
    documents: DataFrame, weight: Column, buckets: int
) -> np.ndarray:
    """Count n-grams per hash bucket, weighting each ``text`` by ``weight``.

    Each task pre-aggregates into one vector and splits it into stripes, which are shuffled and summed incrementally.
    """

    def to_stripes(counts: np.ndarray) -> pa.RecordBatch:
        nonzero_stripes = [
            stripe
            for stripe in range(_NUM_STRIPES)
            if counts[stripe::_NUM_STRIPES].any()
        ]
        values = [counts[stripe::_NUM_STRIPES].tobytes() for stripe in nonzero_stripes]
        return pa.record_batch(
            {
                "stripe": pa.array(nonzero_stripes, pa.int32()),
                "counts": pa.array(values, pa.binary()),
            }
        )

    def sum_stripes(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(buckets)
        for batch in batches:
            for stripe, values in zip(*batch.to_pydict().values()):
                counts[stripe::_NUM_STRIPES] += np.frombuffer(values)
        return counts

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets)
        for batch in split_text_batches(batches):
            tokens = Words.of(batch["text"], WITH_PUNCTUATION, lower=False)
            weights = tokens.spread(
                np.round(batch["weight"].to_numpy() * _WEIGHT_STEPS) / _WEIGHT_STEPS
            )
            for bucket_ids in _ngram_buckets(tokens, buckets):
                counts += np.bincount(bucket_ids, weights, buckets)
        yield to_stripes(counts)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield to_stripes(sum_stripes(batches))

    weighted_df = documents.select("text", weight.cast("double").alias("weight"))
    partial_counts_df = weighted_df.mapInArrow(
        count_partition, "stripe int, counts binary"
    )
    return sum_stripes(
        partial_counts_df.repartition("stripe")
        .mapInArrow(merge_counts, partial_counts_df.schema)
        .toArrow()
        .to_batches()
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that belong to a trigram occurring more than once in that text."""
    starts = np.flatnonzero(words.remaining() >= 3)
    vocab_size = len(words.vocabulary)
    ngram_ids = (
        words.spread(np.arange(len(words.counts)))[starts] * vocab_size
        + words.ids[starts]
    )
    for offset in (1, 2):
        ngram_keys = pa.array(ngram_ids * vocab_size + words.ids[starts + offset])
        ngram_ids = ngram_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return segment_sums(is_repeated, words.offsets)


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _compute_quality_metrics(log_ratios: Broadcast, texts: pa.Array) -> dict:
    words, tokens = (
        Words.of(texts, rule, lower=False)
        for rule in (WHITESPACE_DELIMITED, WITH_PUNCTUATION)
    )
    unigram_scores, bigram_scores = (
        log_ratios.value[bucket_ids]
        for bucket_ids in _ngram_buckets(tokens, len(log_ratios.value))
    )
    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return {
        "n_words": words.counts,
        "word_chars": [
            len(text.translate(None, _NON_WORD_CHAR_BYTES)) for text in raw_texts
        ],
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOL_CHARS)) for text in raw_texts
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in raw_texts],
        "n_repeat_words": _count_repeated_words(words),
        "log_ratio": segment_sums(unigram_scores + bigram_scores, tokens.offsets)
        / np.maximum(2 * tokens.counts, 1),
    }
