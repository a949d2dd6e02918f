"""Scoring documents with a gated recurrent language model that is trained on the corpus itself.

The network predicts symbols. Each of the most frequent words is one, and every other word goes under a symbol that
stands for its ending. Within a symbol, a word's chance follows from its exact count in all training text. So the
network has a fixed size, while the vocabulary grows with the corpus and stays a distributed table.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm import gru
from tallyloom.llm.batches import (
    to_binary_array,
    get_text_buffer,
    lengths_to_offsets,
    segment_sums,
    make_text_udf,
    split_text_batches,
    with_struct_fields,
)
from tallyloom.llm.words import WHITESPACE_DELIMITED, Words, hash_bytes, lookup_sorted
from tallyloom.operators.joins import Lookup, join_lookup
from tallyloom.workspace import (
    materialize,
    materialize_and_measure,
    materialize_to_parquet,
)

# Additive smoothing: added to every count, and used as the count of an out-of-vocabulary word.
PSEUDO_COUNT = 0.5
SUFFIX_BYTES = 3

# The end-of-document token is counted as the empty word.
_END_WORD_HASH = int(hash_bytes(pa.array([b""]))[0])
_COUNT_BATCH_BYTES = 4 << 20
_SCORE_BATCH_BYTES = 32 << 20
_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, log_counts double, log_context double, rare_words array<bigint>"


@dataclass(frozen=True)
class LanguageModelConfig:
    """Network size and training hyperparameters. The network has ``classes`` squared symbols.

    Each of the ``phases`` uses as many model replicas as needed for each to train on about ``replica_tokens`` tokens.
    """

    hidden: int = 16
    classes: int = 32
    window: int = 16
    phases: int = 4
    rate: float = 0.02
    seed: int = 0
    replica_tokens: int = 1 << 20

    def __post_init__(self):
        if not (
            2 <= self.classes <= 256
            and min(self.hidden, self.window, self.phases, self.replica_tokens) > 0
        ):
            raise ValueError(
                "Use 2 to 256 classes, and at least one hidden unit, step, phase and token per copy."
            )

    @property
    def endings(self) -> int:
        """Number of suffix symbols, which occupy the upper half of the symbol range."""
        return self.classes**2 // 2


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: network ``weights``, word ``counts``, and totals of training ``tokens`` and ``distinct`` words.

    ``lexicon`` broadcasts the counts that every task needs: those of the common words, and each symbol's total.
    """

    design: LanguageModelConfig
    weights: Broadcast
    lexicon: Broadcast
    counts: DataFrame
    tokens: int
    distinct: int

    def score(self, documents: DataFrame) -> DataFrame:
        """Score the full ``text`` of every row and return the results with its ``doc_id``.

        ``n_tokens`` counts the words plus the end-of-document token, ``n_known`` counts those seen in training, and
        ``train_tokens`` is the training set size. ``score`` is the model's log10 probability of the text, and
        ``base_score`` is that of a smoothed unigram baseline. Texts are not shuffled: only the hashes of words too rare
        for the lexicon are joined to the counts.

        Null or empty text is scored as a single end-of-document token. Each input row produces one output row,
        including duplicates and rows with a null id. Other columns are ignored, and empty input gives empty output.
        Very long texts are not truncated, but cost about ten times as much per token because their time steps cannot
        be batched.
        """
        score_fn = partial(_score_texts, self.design, self.lexicon, self.weights)
        score_udf = make_text_udf(score_fn, _SCORE_SCHEMA, _SCORE_BATCH_BYTES)
        scored_df = with_struct_fields(
            documents.select("doc_id", "text"), score_udf("text")
        )
        scored_df = materialize(
            scored_df.drop("text").withColumn("row", F.monotonically_increasing_id())
        )
        rare_words_df = scored_df.select("row", F.explode("rare_words").alias("word"))
        corrections_df = (
            join_lookup(
                rare_words_df,
                Lookup(self.counts.select("word", "count"), small=False),
                ["word"],
            )
            .groupBy("row")
            .agg(
                F.count("*").alias("rare_known"),
                F.sum(F.log1p(F.col("count") / PSEUDO_COUNT)).alias("gain"),
            )
        )
        joined_df = scored_df.join(corrections_df.hint("merge"), "row", "left").fillna(
            0, ["rare_known", "gain"]
        )
        log_counts = F.col("log_counts") + F.col("gain")
        log_total = math.log(self.tokens + PSEUDO_COUNT * (self.distinct + 1))
        return joined_df.select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.col("rare_known")).alias("n_known"),
            F.lit(self.tokens).cast("long").alias("train_tokens"),
            ((log_counts - F.col("n_tokens") * log_total) / math.log(10)).alias(
                "base_score"
            ),
            ((log_counts + F.col("log_context")) / math.log(10)).alias("score"),
        )


def fit_language_model(
    documents: DataFrame,
    design: LanguageModelConfig = LanguageModelConfig(),
    lexicon_words: int = 1 << 22,
) -> LanguageModel:
    """Count the words in every ``text``, then train the network for one epoch.

    Words are split on ASCII whitespace, ASCII-lowercased and identified by a 64-bit hash. The epoch runs in phases:
    each task trains a model replica on its partition of the phase's documents, and the replicas are then averaged.
    Documents are partitioned and sorted by a hash of ``doc_id`` and text, so the result does not depend on the input
    partitioning. Texts are read twice, to count words and to encode them as symbols; only the symbols are shuffled.

    Only words with a relative frequency of at least ``1 / lexicon_words`` are broadcast, which caps the lexicon at
    ``lexicon_words`` entries. Null or empty text counts as a single end-of-document token, and rows are not
    deduplicated. Empty input gives a model with an empty vocabulary.
    """
    texts = documents.select("text")
    sc = documents.sparkSession.sparkContext
    partial_counts = texts.mapInArrow(
        partial(_count_words, design), "word bigint, ending int, count bigint"
    )
    counts = partial_counts.groupBy("word").agg(
        F.min("ending").alias("ending"), F.sum("count").alias("count")
    )
    counts, (num_tokens, vocab_size) = materialize_and_measure(
        counts, F.struct(F.sum("count"), F.count("*"))
    )
    num_tokens = num_tokens or 0
    lexicon = sc.broadcast(_build_lexicon(counts, num_tokens / lexicon_words, design))

    symbol_counts = lexicon.value["masses"]
    weights = gru.init_weights(
        symbol_counts / symbol_counts.sum(), design.classes, design.hidden, design.seed
    )
    encode_udf = make_text_udf(
        partial(_encode_symbol_streams, design, lexicon),
        "symbols binary",
        _COUNT_BATCH_BYTES,
    )
    streams_df = documents.select(
        F.xxhash64("doc_id", "text").alias("lot"),
        encode_udf("text")["symbols"].alias("symbols"),
    )
    streams_df = materialize_to_parquet(
        streams_df.withColumn("phase", F.pmod("lot", design.phases)), "phase"
    )
    num_replicas = math.ceil(num_tokens / design.phases / design.replica_tokens) or 1
    for phase in range(design.phases):
        phase_df = (
            streams_df.filter(F.col("phase") == phase)
            .repartition(num_replicas, "lot")
            .sortWithinPartitions("lot")
        )
        weights = _train_phase(
            phase_df.select("symbols"),
            design,
            weights,
            design.rate * (1 - phase / design.phases),
        )
    return LanguageModel(
        design, sc.broadcast(weights), lexicon, counts, num_tokens, vocab_size
    )


def _suffix_symbols(vocabulary: pa.Array, design: LanguageModelConfig) -> np.ndarray:
    suffixes = pc.binary_slice(
        pc.binary_reverse(vocabulary), 0, SUFFIX_BYTES
    ).dictionary_encode()
    symbols = design.classes**2 - 1 - hash_bytes(suffixes.dictionary) % design.endings
    return symbols.astype(np.int32)[suffixes.indices.to_numpy()]


def _count_words(
    design: LanguageModelConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _COUNT_BATCH_BYTES):
        words = Words.of(batch["text"], WHITESPACE_DELIMITED)
        yield pa.record_batch(
            {
                "word": np.append(hash_bytes(words.vocabulary), _END_WORD_HASH),
                "ending": np.append(
                    _suffix_symbols(words.vocabulary, design), np.int32(gru.END_SYMBOL)
                ),
                "count": np.append(np.bincount(words.ids), len(batch)),
            }
        )


def _build_lexicon(
    counts: DataFrame, min_count: float, design: LanguageModelConfig
) -> dict[str, np.ndarray]:
    """Collect the sorted common ``words``, their (count, symbol) ``entries``, and each symbol's smoothed count."""
    common_words = counts.filter(F.col("count") >= min_count).toArrow().sort_by("word")
    word_hashes, suffix_symbols, frequencies = (
        column.to_numpy() for column in common_words.columns
    )
    frequency_order = np.argsort(-frequencies, kind="stable")
    top_indices = frequency_order[word_hashes[frequency_order] != _END_WORD_HASH][
        : design.classes**2 - design.endings - 1
    ]
    symbols = suffix_symbols.copy()
    symbols[top_indices] = 1 + np.arange(len(top_indices))

    # Each symbol reserves a pseudo-count for one out-of-vocabulary word, unless it represents a single word.
    symbol_counts = np.full(design.classes**2, PSEUDO_COUNT)
    for symbol, smoothed_count in (
        counts.groupBy("ending").agg(F.sum(F.col("count") + PSEUDO_COUNT)).collect()
    ):
        symbol_counts[symbol] = smoothed_count + PSEUDO_COUNT * (
            symbol != gru.END_SYMBOL
        )
    symbol_counts[symbols[top_indices]] = frequencies[top_indices] + PSEUDO_COUNT
    np.subtract.at(
        symbol_counts, suffix_symbols[top_indices], symbol_counts[symbols[top_indices]]
    )
    return {
        "words": word_hashes,
        "entries": np.stack([frequencies, symbols], axis=1),
        "masses": symbol_counts,
    }


@dataclass(frozen=True)
class _Tokens:
    """A batch of tokenized texts, including end-of-document tokens.

    ``ids`` index into ``words`` (hashes), ``counts`` (from the lexicon) and ``symbols``.
    """

    ids: np.ndarray
    offsets: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        design: LanguageModelConfig,
        lexicon: dict[str, np.ndarray],
    ) -> "_Tokens":
        words = Words.of(texts, WHITESPACE_DELIMITED)
        word_hashes = np.append(hash_bytes(words.vocabulary), _END_WORD_HASH)
        counts, symbols = lookup_sorted(
            lexicon["words"], lexicon["entries"], word_hashes
        ).T
        rare_indices = np.flatnonzero(counts[:-1] == 0)
        symbols[rare_indices] = _suffix_symbols(
            words.vocabulary.take(rare_indices), design
        )
        ids = np.insert(words.ids, words.offsets[1:], len(words.vocabulary))
        return cls(
            ids,
            lengths_to_offsets(words.counts + 1),
            word_hashes,
            counts,
            symbols.astype(np.uint16),
        )


def _encode_symbol_streams(
    design: LanguageModelConfig, lexicon: Broadcast, texts: pa.Array
) -> dict:
    tokens = _Tokens.of(texts, design, lexicon.value)
    stream = tokens.symbols[tokens.ids]
    return {"symbols": to_binary_array(stream.data, tokens.offsets * stream.itemsize)}


def _train_phase(
    streams_df: DataFrame,
    design: LanguageModelConfig,
    weights: gru.Weights,
    learning_rate: float,
) -> gru.Weights:
    """Train one model replica per partition and average their parameters, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = np.frombuffer(
            b"".join(get_text_buffer(batch["symbols"])[0] for batch in batches),
            np.uint16,
        )
        if num_tokens := len(stream):
            trainer = gru.Trainer(weights, design.window, learning_rate)
            trainer.learn(stream)
            flat_weights = np.concatenate(
                [array.ravel() for array in trainer.weights.values()], dtype=np.float64
            )
            indices = np.arange(len(flat_weights))
            yield pa.record_batch(
                {
                    "place": indices,
                    "value": flat_weights,
                    "seen": np.full_like(indices, num_tokens),
                }
            )

    replicas_df = streams_df.mapInArrow(
        train_partition, "place bigint, value double, seen bigint"
    )
    means = (
        replicas_df.groupBy("place")
        .agg(F.expr("sum(value * seen) / sum(seen) as mean"))
        .toArrow()
        .sort_by("place")
    )
    if not len(means):
        return weights
    chunks = np.split(
        means["mean"].to_numpy().astype(np.float32),
        np.cumsum([array.size for array in weights.values()]),
    )
    return {
        name: chunk.reshape(array.shape)
        for (name, array), chunk in zip(weights.items(), chunks)
    }


def _score_texts(
    design: LanguageModelConfig, lexicon: Broadcast, weights: Broadcast, texts: pa.Array
) -> dict:
    """Score texts, treating words missing from the lexicon as out-of-vocabulary and listing them in ``rare_words``.

    A word's log probability has two terms: the log of its smoothed count, summed in ``log_counts``, and the log of its
    symbol's probability divided by the symbol's count, summed in ``log_context``.
    """
    log_symbol_counts = np.log(lexicon.value["masses"])
    streams = []
    results = []
    for batch in split_text_batches(
        [pa.record_batch({"text": texts})], _COUNT_BATCH_BYTES
    ):
        tokens = _Tokens.of(batch["text"], design, lexicon.value)
        is_rare = (tokens.counts == 0)[tokens.ids]
        rare_counts = segment_sums(is_rare, tokens.offsets)
        streams.append(tokens.symbols[tokens.ids])
        result = {
            "n_tokens": np.diff(tokens.offsets),
            "n_known": np.diff(tokens.offsets) - rare_counts,
            "log_counts": segment_sums(
                np.log(tokens.counts + PSEUDO_COUNT)[tokens.ids], tokens.offsets
            ),
            "log_masses": segment_sums(log_symbol_counts[streams[-1]], tokens.offsets),
            "rare_words": pa.ListArray.from_arrays(
                lengths_to_offsets(rare_counts), tokens.words[tokens.ids[is_rare]]
            ),
        }
        results.append(pa.record_batch(result))
    combined = pa.concat_batches(results)
    log_likelihoods = gru.compute_log_likelihoods(
        weights.value,
        np.concatenate(streams),
        lengths_to_offsets(combined["n_tokens"].to_numpy()),
    )
    return dict(
        zip(combined.column_names, combined.columns),
        log_context=log_likelihoods - combined["log_masses"].to_numpy(),
    )
