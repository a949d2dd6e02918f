"""Toxicity scoring with two interpolated Kneser-Ney language models, one for toxic and one for ordinary text.

Both back off from bigram to unigram, and from unigram to stem. If estimated independently, they would differ by chance
on every rare n-gram, and that noise would outweigh the few informative words. The models therefore pool their counts:
each n-gram's count is split between the classes in the same proportions as its backoff, unless enough independent
examples show that its own proportions differ.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.batches import (
    segment_sums,
    make_text_udf,
    split_text_batches,
    with_struct_fields,
)
from tallyloom.llm.examples import sample_labelled_examples
from tallyloom.llm.words import (
    ALPHANUMERIC,
    Words,
    hash_bytes,
    lookup_sorted,
    hash_pairs,
)
from tallyloom.workspace import materialize, materialize_and_measure

TOXICITY_THRESHOLD = 0.7
KNESER_NEY_DISCOUNT = 0.75
STEM_BYTES = 5
# Assumed size of the open vocabulary over which the lowest orders distribute their probability mass.
STEM_VOCABULARY_SIZE = 1 << 20
WORDS_PER_STEM = 64

_TOKENS_SCHEMA = (
    "context int, previous bigint, word bigint, stem int, witness int, observed double"
)


@dataclass(frozen=True)
class ToxicityModel:
    """N-gram ``tables``, the ``prior`` log odds of toxicity, and a linear map from log-likelihood ratio to log odds."""

    tables: Broadcast
    prior: float
    intercept: float
    slope: float

    def score(
        self,
        documents: DataFrame,
        threshold: float = TOXICITY_THRESHOLD,
        text: str = "text",
    ) -> DataFrame:
        """Add toxicity scores to each row, based only on its full text. Requires no shuffle.

        ``toxic_log_likelihood`` and ``ordinary_log_likelihood`` are in nats per word. ``score`` is the probability that
        the text is toxic, derived from their difference. ``predicted`` is 1 if ``score >= threshold``, else 0.

        A null text or one with no words has log-likelihoods of 0 and is scored with the prior. Identical texts get
        identical scores, duplicate rows are preserved, and empty input gives empty output. Other columns pass through,
        but existing columns with the same names as the outputs are replaced.
        """
        scored = with_struct_fields(documents, _log_likelihoods(self.tables, text))
        toxic = F.col("toxic_log_likelihood")
        ordinary = F.col("ordinary_log_likelihood")
        log_odds = F.when(ordinary == 0, self.prior).otherwise(
            self.intercept + self.slope * (toxic - ordinary)
        )
        score = 1 / (1 + F.exp(-log_odds))
        return scored.withColumns(
            {"score": score, "predicted": (score >= threshold).cast("int")}
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_bytes_per_class: int = 8 << 20,
    min_evidence: float = 8.0,
) -> ToxicityModel:
    """Fit a model on ``documents`` (``doc_id``, ``text``) with binary ``labels`` (``doc_id``, ``toxic``).

    Training uses at most ``max_bytes_per_class`` of distinct labelled texts, which also bounds the size of the
    broadcast tables. An n-gram's own class proportions outweigh those of its backoff once they improve the
    log-likelihood of its examples by ``min_evidence`` nats.

    Rows with a null id, text or label are ignored, and duplicate rows count once. If either class has no examples,
    the two models are identical and every text is scored with the prior, which is 0.5 if there are no examples at all.
    """
    labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") != 0).cast("int").alias("label")
    )
    examples = sample_labelled_examples(documents, labels, max_bytes_per_class)
    tables = documents.sparkSession.sparkContext.broadcast(
        _estimate_ngram_tables(examples, min_evidence)
    )
    scored = with_struct_fields(examples, _log_likelihoods(tables, "text"))
    log_ratios = scored.selectExpr(
        "toxic_log_likelihood - ordinary_log_likelihood as ratio", "label", "weight"
    ).toArrow()
    return ToxicityModel(
        tables,
        *_calibrate(
            *(column.to_numpy() for column in log_ratios.sort_by("ratio").columns)
        ),
    )


def _hash_stems(words: Words) -> np.ndarray:
    return hash_bytes(pc.binary_slice(words.vocabulary, 0, STEM_BYTES)).astype(np.int32)


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words = Words.of(batch["text"], ALPHANUMERIC)
        word_hashes = hash_bytes(words.vocabulary)[words.ids]
        yield pa.record_batch(
            {
                "context": words.shifted(words.shifted(word_hashes)).astype(np.int32),
                "previous": words.shifted(word_hashes),
                "word": word_hashes,
                "stem": _hash_stems(words)[words.ids],
                "witness": words.spread(batch["witness"].to_numpy()),
                "observed": words.spread(batch["label"].to_numpy().astype(float)),
            }
        )


def _aggregate_backoffs(ngrams: DataFrame, *keys: str) -> DataFrame:
    """Aggregate n-grams to their backoff order, counting each distinct n-gram once (Kneser-Ney continuation counts).

    ``observed`` is their mean toxic share. Each n-gram carries the hash of one source example as its ``witness``, so
    neither near-duplicate examples nor a word repeated within one example inflate the distinct count ``witnesses``.
    Only small counts matter, so it is estimated by linear counting on a 64-bit bitmap, which allows partial aggregation
    before the shuffle however frequent an n-gram is.
    """
    num_set_bits = F.bit_count(F.bit_or(F.expr("shiftleft(1L, witness)")))
    return ngrams.groupBy(*keys).agg(
        F.sum("occurrences").alias("occurrences"),
        F.count("*").alias("continuations"),
        F.avg("observed").alias("observed"),
        F.min("witness").alias("witness"),
        F.least(F.count("*"), -65 * F.log1p(-num_set_bits / 65)).alias("witnesses"),
    )


def _smoothed_toxic_share(backoff_share: Column, min_evidence: float) -> Column:
    """Interpolate from the backoff's toxic share to the observed share, weighted by the probability that they differ."""
    observed = F.col("observed")
    num_examples = F.col("witnesses")
    kl_divergence = sum(
        F.when(actual > 0, actual * F.log(F.try_divide(actual, expected))).otherwise(
            0.0
        )
        for actual, expected in (
            (observed, backoff_share),
            (1 - observed, 1 - backoff_share),
        )
    )
    prob_differs = 1 / (
        1 + F.exp(min_evidence - num_examples * F.coalesce(kl_divergence, F.lit(0.0)))
    )
    return backoff_share + prob_differs * (observed - backoff_share) * num_examples / (
        num_examples + 1
    )


def _estimate_ngram_tables(
    examples: DataFrame, min_evidence: float
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Estimate n-gram lookup tables with sorted keys and two values per key, for the ordinary and toxic models."""
    tokens = examples.select(
        "text", "label", F.hash("text").alias("witness")
    ).mapInArrow(_tokenize_batches, _TOKENS_SCHEMA)
    trigrams = tokens.groupBy("stem", "word", "previous", "context").agg(
        F.count("*").alias("occurrences"),
        F.avg("observed").alias("observed"),
        F.min("witness").alias("witness"),
    )
    bigrams, global_share = materialize_and_measure(
        _aggregate_backoffs(trigrams, "stem", "word", "previous"), F.avg("observed")
    )
    unigrams = materialize(_aggregate_backoffs(bigrams, "stem", "word"))

    def with_smoothed_share(
        ngrams: DataFrame, backoffs: DataFrame, join_key: str
    ) -> DataFrame:
        joined = ngrams.join(backoffs.select(join_key, "share"), join_key)
        return joined.withColumn(
            "share", _smoothed_toxic_share(F.col("share"), min_evidence)
        )

    # With only one class, no share can differ from the global share, so each model gets half of every count.
    global_share, min_evidence = (
        (global_share, min_evidence)
        if global_share and global_share < 1
        else (0.5, math.inf)
    )
    stems = _aggregate_backoffs(unigrams, "stem").withColumn(
        "share", _smoothed_toxic_share(F.lit(global_share), min_evidence)
    )
    stems = materialize(stems.select("stem", "continuations", "share"))
    unigrams = materialize(
        with_smoothed_share(unigrams, stems, "stem").select(
            "word", "continuations", "share"
        )
    )
    bigrams = materialize(
        with_smoothed_share(bigrams, unigrams, "word").select(
            "previous", "word", "occurrences", "share"
        )
    )
    return {
        "stems": _lower_order_table(stems),
        "words": _lower_order_table(unigrams),
        **_highest_order_tables(bigrams),
    }


def _class_shares(toxic_share: np.ndarray) -> np.ndarray:
    return np.stack([1 - toxic_share, toxic_share], axis=1)


def _build_lookup_table(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    return keys[order], values[order].astype(np.float32)


def _lower_order_table(ngrams: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Build a lookup table of each n-gram's discounted continuation probability per class."""
    keys, counts, toxic_share = (
        column.to_numpy() for column in ngrams.toArrow().columns
    )
    class_shares = _class_shares(toxic_share)
    return _build_lookup_table(
        keys,
        class_shares
        * (counts - KNESER_NEY_DISCOUNT)[:, None]
        / (counts @ class_shares),
    )


def _highest_order_tables(
    bigrams: DataFrame,
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Build lookup tables of each bigram's discounted conditional probability, and of their sum per history word.

    Singleton bigrams are fully discounted, which prunes most bigrams from the tables.
    """
    count = F.col("occurrences")
    toxic = F.col("share")
    discounted_count = F.when(count > 1, count - KNESER_NEY_DISCOUNT).otherwise(0.0)
    sums = (
        F.sum(value * share)
        for value in (count, discounted_count)
        for share in (1 - toxic, toxic)
    )
    histories = (
        bigrams.groupBy("previous")
        .agg(*sums, F.max(count).alias("most"))
        .filter("most > 1")
        .drop("most")
    )
    history_keys, *sums = (column.to_numpy() for column in histories.toArrow().columns)
    totals = np.stack(sums[:2], axis=1)
    discounted_totals = np.stack(sums[2:], axis=1)
    previous, word, counts, share = (
        column.to_numpy() for column in bigrams.filter(count > 1).toArrow().columns
    )
    probs = (
        _class_shares(share)
        * (counts - KNESER_NEY_DISCOUNT)[:, None]
        / lookup_sorted(*_build_lookup_table(history_keys, totals), previous)
    )
    return {
        "pairs": _build_lookup_table(hash_pairs(previous, word), probs),
        "histories": _build_lookup_table(history_keys, discounted_totals / totals),
    }


def word_probabilities(
    tables: dict[str, tuple[np.ndarray, np.ndarray]], words: Words
) -> np.ndarray:
    """Return P(word | previous word), with one row per word and one column each for the ordinary and toxic models."""

    def interpolate(
        table_name: str, keys: np.ndarray, backoff_probs: np.ndarray | float
    ) -> np.ndarray:
        backoff_weight = 1 - np.einsum("ij->j", tables[table_name][1], dtype=np.float64)
        return lookup_sorted(*tables[table_name], keys) + backoff_weight * backoff_probs

    vocab_hashes = hash_bytes(words.vocabulary)
    unigram_probs = interpolate(
        "words",
        vocab_hashes,
        interpolate("stems", _hash_stems(words), 1 / STEM_VOCABULARY_SIZE)
        / WORDS_PER_STEM,
    )
    history_keys = np.append(0, vocab_hashes)
    history_ids = words.shifted(words.ids + 1)
    backoff_weight = 1 - lookup_sorted(*tables["histories"], history_keys)
    bigram_probs = lookup_sorted(
        *tables["pairs"], hash_pairs(history_keys[history_ids], vocab_hashes[words.ids])
    )
    return bigram_probs + backoff_weight.take(history_ids, axis=0) * unigram_probs.take(
        words.ids, axis=0
    )


def _log_likelihoods(tables: Broadcast, text: str) -> Column:
    def compute(texts: pa.Array) -> dict[str, np.ndarray]:
        words = Words.of(texts, ALPHANUMERIC)
        log_probs = np.log(word_probabilities(tables.value, words))
        ordinary, toxic = (
            segment_sums(column, words.offsets) / np.maximum(words.counts, 1)
            for column in log_probs.T
        )
        return {"toxic_log_likelihood": toxic, "ordinary_log_likelihood": ordinary}

    return make_text_udf(
        compute, "toxic_log_likelihood double, ordinary_log_likelihood double"
    )(text)


def _calibrate(
    log_ratios: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float, float]:
    """Return the prior log odds, and the intercept and slope that minimize log loss on smoothed targets (Platt, 1999).

    The intercept is constrained between the prior and even odds, so a text that is equally likely under both models is
    not flagged when toxicity is rare. Calibration reuses the training examples, since pooling the counts keeps the
    models from memorizing them.
    """
    ordinary_weight, toxic_weight = np.bincount(labels, weights, minlength=2)
    prior = math.log((toxic_weight + 1) / (ordinary_weight + 1))
    targets = np.where(
        labels == 1, (toxic_weight + 1) / (toxic_weight + 2), 1 / (ordinary_weight + 2)
    )

    def log_loss(params: tuple[float, float]) -> float:
        log_odds = params[0] + params[1] * log_ratios
        return weights @ (np.logaddexp(0, log_odds) - targets * log_odds)

    return prior, *min(
        product(np.linspace(prior, 0, 9).tolist(), np.geomspace(1, 1000, 61).tolist()),
        key=log_loss,
    )
