import math
import random
from collections import defaultdict
from statistics import fmean
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.llm.examples import sample_labelled_examples
from tallyloom.llm.toxicity import (
    STEM_VOCABULARY_SIZE,
    WORDS_PER_STEM,
    fit_toxicity_model,
    word_probabilities,
)
from tallyloom.llm.words import ALPHANUMERIC, Words
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    alphanumeric_words,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)

# Synthetic insults. The last is toxic only as a phrase: its individual words appear in every sample text.
INSULTS = ("blargh", "zorkface", "eat socks")


def make_sample_text(rng, insults=()):
    words = make_random_text(rng, rng.randint(40, 120)).split()
    for phrase in ("eat well", "clean socks", *insults):
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    texts = [
        make_sample_text(rng, rng.choices(INSULTS, k=3) if i % 5 == 0 else ())
        for i in range(600)
    ]
    labels_df = spark.range(600).selectExpr("id AS doc_id", "int(id % 5 = 0) AS toxic")
    return fit_toxicity_model(make_documents_df(spark, texts), labels_df)


def test_classifies_unseen_texts_by_words_and_phrases(spark, model):
    rng = random.Random(5)
    cases = [[insult] * 3 for insult in INSULTS for _ in range(30)] + [[]] * 200
    scored_df = model.score(
        make_documents_df(spark, [make_sample_text(rng, insults) for insults in cases])
    )
    assert_same_rows(
        scored_df.select("doc_id", "predicted"),
        [(n, int(bool(case))) for n, case in enumerate(cases)],
    )


def test_score_is_length_normalized_and_covers_full_text(spark, model):
    rng = random.Random(6)
    toxic_text = make_sample_text(rng, INSULTS)
    texts = [
        toxic_text,
        f"{toxic_text} " * 50,
        make_random_text(rng, 20_000) + " blargh ka" * 1000,
    ]
    rows = model.score(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    log_ratios = [
        row.toxic_log_likelihood - row.ordinary_log_likelihood for row in rows
    ]
    assert log_ratios[1] == pytest.approx(log_ratios[0], abs=0.01)
    assert [row.predicted for row in rows] == [1, 1, 1]


@pytest.mark.parametrize("history", ["", "aaaaa", "ddddd", "unseen"])
def test_word_probabilities_sum_to_one_for_both_classes(spark, history):
    rng = random.Random(7)
    vocabulary = ["aaaaa", "bbbbb", "ccccc", "ddddd"]
    texts = [" ".join(rng.choices(vocabulary[: 3 + i % 2], k=6)) for i in range(12)]
    labels_df = spark.range(12).selectExpr("id AS doc_id", "id % 2 AS toxic")
    tables = fit_toxicity_model(
        make_documents_df(spark, texts), labels_df, min_evidence=1
    ).tables.value
    # Cover each known word, one representative for the other words with its stem, and one for all words with unseen stems.
    multiplicities = dict.fromkeys(vocabulary, 1) | {
        f"{word}x": WORDS_PER_STEM - 1 for word in vocabulary
    }
    multiplicities["zzzzz"] = (STEM_VOCABULARY_SIZE - len(vocabulary)) * WORDS_PER_STEM
    words = Words.of(
        pa.array([f"{history} {word}" for word in multiplicities]), ALPHANUMERIC
    )
    probabilities = word_probabilities(tables, words)[words.offsets[1:] - 1]
    assert np.array(list(multiplicities.values())) @ probabilities == pytest.approx(
        [1, 1], abs=1e-5
    )
    assert probabilities[3, 1] > probabilities[3, 0]


def test_handles_edge_case_rows_and_conflicting_columns(odd, model):
    rows = model.score(
        with_conflicting_columns(odd, "score", "predicted", "toxic")
    ).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score < 0.7 and row.toxic == "extra" for row in rows
    )
    assert {round(row.score, 2) for row in rows if not (row.text or "").strip()} == {
        0.2
    }
    assert len({(row.text, row.score) for row in rows}) == len(
        {row.text for row in rows}
    )


def test_fits_on_edge_case_rows_with_single_class(spark, odd):
    labels_df = spark.createDataFrame(
        [(1, 1), (2, 0), (6, 0), (8, 0), (8, 0), (9, None), (None, 1)],
        ["doc_id", "toxic"],
    )
    documents_df = with_conflicting_columns(odd, "toxic", "label", "size")
    scores_df = (
        fit_toxicity_model(documents_df, with_conflicting_columns(labels_df, "text"))
        .score(odd)
        .select("score")
        .distinct()
    )
    assert_same_rows(scores_df, [(1 / 6,)])


def test_handles_empty_inputs(spark, odd, empty, model):
    assert model.score(empty).collect() == []
    empty_model = fit_toxicity_model(
        empty, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert_same_rows(
        empty_model.score(odd).select("score", "predicted").distinct(), [(0.5, 0)]
    )


def test_sampled_examples_respect_size_limit_regardless_of_partitioning(spark):
    texts = [f"{i:0500}" for i in range(1000)]
    labels_df = spark.range(1000).selectExpr("id AS doc_id", "int(id < 20) AS label")
    first, second = (
        sample_labelled_examples(
            make_documents_df(spark, texts, num_partitions), labels_df, 50_000
        ).collect()
        for num_partitions in (1, 7)
    )
    assert sorted(first) == sorted(second)
    assert [row.weight for row in first if row.label] == [1] * 20
    majority_weights = [row.weight for row in first if not row.label]
    assert 80 <= len(majority_weights) <= 100 and sum(
        majority_weights
    ) == pytest.approx(980, rel=0.3)


def aggregate_by_backoff(ngram_stats, backoff_key):
    groups = defaultdict(list)
    for key, stats in ngram_stats.items():
        groups[backoff_key(key)].append(stats)
    return {
        key: SimpleNamespace(
            count=sum(stats.count for stats in group),
            continuations=len(group),
            observed=fmean(stats.observed for stats in group),
            witness=min(stats.witness for stats in group),
            witnesses=min(
                len(group),
                -65 * math.log(1 - len({stats.witness % 64 for stats in group}) / 65),
            ),
        )
        for key, group in groups.items()
    }


def reference_kneser_ney(examples, label):
    """Fit one class on (text, label, hash) examples and return a function that computes P(word | previous word)."""
    token_stats = {}
    for text, toxic, text_hash in examples:
        words = [None, None, *alphanumeric_words(text)]
        for position in range(2, len(words)):
            token_key = *words[position - 2 : position + 1], text, position
            token_stats[token_key] = SimpleNamespace(
                count=1, observed=toxic, witness=text_hash
            )
    bigrams = aggregate_by_backoff(
        aggregate_by_backoff(token_stats, lambda key: key[:3]), lambda key: key[1:]
    )
    words = aggregate_by_backoff(bigrams, lambda bigram: bigram[1])
    stems = aggregate_by_backoff(words, lambda word: word.encode()[:5])

    def shrink_toward_prior(stats, prior):
        class_rates = (stats.observed, prior), (1 - stats.observed, 1 - prior)
        evidence = stats.witnesses * sum(
            observed * math.log(observed / expected)
            for observed, expected in class_rates
            if observed
        )
        stats.toxic = prior + (stats.observed - prior) * stats.witnesses / (
            stats.witnesses + 1
        ) / (1 + math.exp(8 - evidence))
        stats.share = stats.toxic if label else 1 - stats.toxic

    base_rate = fmean(bigram.observed for bigram in bigrams.values())
    bigram_counts = defaultdict(dict)
    for stem in stems.values():
        shrink_toward_prior(stem, base_rate)
    for word, stats in words.items():
        shrink_toward_prior(stats, stems[word.encode()[:5]].toxic)
    for (previous, word), stats in bigrams.items():
        shrink_toward_prior(stats, words[word].toxic)
        bigram_counts[previous][word] = stats.share * stats.count, stats.share * (
            stats.count - 0.75
        ) * (stats.count > 1)

    def interpolate(counts, key, backoff):
        total = sum(count for count, _ in counts.values()) or 1
        return (
            counts.get(key, (0, 0))[1] / total
            + (1 - sum(discounted for _, discounted in counts.values()) / total)
            * backoff
        )

    stem_counts, word_counts = (
        {
            key: (
                stats.share * stats.continuations,
                stats.share * (stats.continuations - 0.75),
            )
            for key, stats in level.items()
        }
        for level in (stems, words)
    )

    def conditional_probability(previous, word):
        unigram_probability = interpolate(
            word_counts, word, interpolate(stem_counts, word.encode()[:5], 2**-20) / 64
        )
        return interpolate(bigram_counts[previous], word, unigram_probability)

    return conditional_probability


def test_log_likelihoods_match_reference_kneser_ney(spark):
    rng = random.Random(22)
    texts = [make_sample_text(rng, INSULTS * (i % 3 == 0)) for i in range(90)]
    documents_df = make_documents_df(spark, texts).selectExpr(
        "*", "int(doc_id % 3 = 0) AS toxic"
    )
    examples = documents_df.selectExpr("text", "toxic", "hash(text)").collect()
    eval_texts = [
        texts[0],
        make_sample_text(rng),
        "eat socks",
        "Blarghs, unheard-of words",
    ]
    scored_rows = (
        fit_toxicity_model(documents_df.drop("toxic"), documents_df)
        .score(make_documents_df(spark, eval_texts))
        .orderBy("doc_id")
        .collect()
    )
    for label, column in enumerate(["ordinary_log_likelihood", "toxic_log_likelihood"]):
        reference_model, tokenized_texts = reference_kneser_ney(examples, label), map(
            alphanumeric_words, eval_texts
        )
        expected = [
            fmean(map(math.log, map(reference_model, [None, *words], words)))
            for words in tokenized_texts
        ]
        assert [row[column] for row in scored_rows] == pytest.approx(expected, abs=1e-4)
