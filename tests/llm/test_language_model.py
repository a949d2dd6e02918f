import math
import random
from collections import Counter

import numpy as np
import pytest

from tallyloom.llm import gru, jobs
from tallyloom.llm.batches import lengths_to_offsets
from tallyloom.llm.language_model import LanguageModelConfig, fit_language_model
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    lower_ascii,
    make_edge_case_rows,
    make_random_text,
    spaced_words,
    with_conflicting_columns,
)

CLASSES, HIDDEN = 3, 4
BASE_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]


@pytest.fixture
def weights():
    rng = np.random.default_rng(15)
    initial_weights = gru.init_weights(np.ones(CLASSES**2), CLASSES, HIDDEN, seed=0)
    return {
        name: rng.normal(0, 0.7, array.shape) for name, array in initial_weights.items()
    }


def score_sequentially(weights, symbols):
    state, log_likelihood = np.zeros(HIDDEN), 0
    for previous, symbol in zip([gru.END_SYMBOL, *symbols], symbols):
        input_proj = (
            weights["embedding"][previous] @ weights["input"] + weights["bias"][:, 0]
        )
        hidden_proj = state @ weights["recurrent"]
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        member_index, class_index = divmod(symbol, CLASSES)
        for layer, target in (
            (weights["classes"][0], class_index),
            (weights["members"][class_index], member_index),
        ):
            exp_logits = np.exp(layer @ np.append(state, 1))
            log_likelihood += math.log(exp_logits[target] / exp_logits.sum())
    return log_likelihood


def compute_base_scores(train_texts, rows):
    counts = Counter(
        token
        for text in train_texts
        for token in [*spaced_words(lower_ascii(text)), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text, *_ in rows:
        token_counts = [
            counts[token] for token in [*spaced_words(lower_ascii(text)), None]
        ]
        score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(
            map(bool, token_counts)
        ), counts.total(), score


def test_large_logits_do_not_overflow_float32(weights):
    weights |= {name: weights[name] * 100 for name in ("classes", "members")}
    float32_weights = {
        name: array.astype(np.float32) for name, array in weights.items()
    }
    symbols = [*range(1, CLASSES**2), gru.END_SYMBOL]
    (actual,) = gru.compute_log_likelihoods(
        float32_weights, np.array(symbols), lengths_to_offsets([len(symbols)])
    )
    assert actual == pytest.approx(score_sequentially(weights, symbols), rel=1e-4)


def test_batched_log_likelihoods_match_sequential_scoring(weights):
    rng = random.Random(16)
    lengths = [0, 9000, 1, *(rng.randint(0, 40) for _ in range(600))]
    documents = [
        [*rng.choices(range(1, CLASSES**2), k=length), gru.END_SYMBOL]
        for length in lengths
    ]
    actual = gru.compute_log_likelihoods(
        weights,
        np.concatenate(documents),
        lengths_to_offsets(list(map(len, documents))),
    )
    assert actual == pytest.approx(
        [score_sequentially(weights, document) for document in documents]
    )


def test_factored_softmax_sums_to_one(weights):
    all_symbols = np.arange(CLASSES**2)[None]
    forward_pass = gru.ForwardPass(
        weights,
        np.full((CLASSES**2, HIDDEN), 0.3),
        np.full_like(all_symbols, 5),
        all_symbols,
    )
    assert np.exp(forward_pass.log_chances).sum() == pytest.approx(1)


def test_backpropagation_matches_numerical_gradients(weights):
    inputs, targets = np.random.default_rng(17).integers(0, CLASSES**2, (2, 6, 5))
    assert (inputs[1:] == gru.END_SYMBOL).any()
    state = np.full((5, HIDDEN), 0.2)
    for name, gradient in (
        gru.ForwardPass(weights, state, inputs, targets).gradients().items()
    ):
        for index in np.ndindex(gradient.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                weights[name][index] += delta
                losses.append(
                    -gru.ForwardPass(weights, state, inputs, targets).log_chances.sum()
                )
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-5
            ), name


def test_gru_learns_word_order_and_topic_unlike_unigram_baseline(spark):
    rng = random.Random(18)

    def make_text():
        topic = rng.choice(["ab", "cd", "ef"])
        return " ".join(
            f"{word} {word}s" for word in make_random_text(rng, 40, topic).split()
        )

    model = fit_language_model(
        make_documents_df(spark, [make_text() for _ in range(1200)]),
        LanguageModelConfig(classes=16),
    )
    held_out_texts = [make_text() for _ in range(30)]
    shuffled_texts = [" ".join(rng.sample(text.split(), 80)) for text in held_out_texts]
    rows = (
        model.score(make_documents_df(spark, held_out_texts + shuffled_texts))
        .orderBy("doc_id")
        .collect()
    )
    for ordered, shuffled in zip(rows[:30], rows[30:]):
        assert ordered.base_score == pytest.approx(shuffled.base_score)
        assert 0 > ordered.score > 0.6 * ordered.base_score > shuffled.score


def test_scores_are_independent_of_input_partitioning(spark, sample_dir):
    documents_df = jobs.read_corpus_table(spark, sample_dir)
    is_held_out = jobs.held_out(5)
    gains = []
    for num_partitions in (1, 4, 64):
        model = fit_language_model(
            documents_df.filter(~is_held_out).repartition(num_partitions),
            LanguageModelConfig(replica_tokens=40_000),
        )
        scores_df = model.score(documents_df.filter(is_held_out))
        gains.append(
            scores_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        )
    assert min(gains) > 0.2 and max(gains) - min(gains) < 1e-4


def test_scores_are_independent_of_lexicon_size(spark):
    rng = random.Random(19)
    texts = [make_random_text(rng, rng.randint(0, 60)) for _ in range(60)]
    train_df = make_documents_df(spark, texts[:40], partitions=1)
    config = LanguageModelConfig(classes=3, phases=1)
    small_lexicon_df, large_lexicon_df = (
        fit_language_model(train_df, config, size).score(
            make_documents_df(spark, texts)
        )
        for size in (100, 10**6)
    )
    assert_same_rows(
        small_lexicon_df.select(BASE_COLUMNS),
        compute_base_scores(texts[:40], enumerate(texts)),
    )
    assert_same_rows(small_lexicon_df, large_lexicon_df)


def test_handles_edge_case_rows_and_conflicting_columns(odd):
    documents_df = with_conflicting_columns(
        odd, "score", "row", "word", "count", "n_tokens"
    )
    scored_rows = (
        fit_language_model(
            documents_df.filter("doc_id < 7"), LanguageModelConfig(phases=2)
        )
        .score(documents_df)
        .collect()
    )
    assert_same_rows(
        [row[:-1] for row in scored_rows],
        compute_base_scores(
            [text for _, text, _ in make_edge_case_rows()[:6]], make_edge_case_rows()
        ),
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_handles_empty_tables(spark, empty):
    model = fit_language_model(empty, LanguageModelConfig(phases=1))
    assert model.score(empty).collect() == []
    row = model.score(make_documents_df(spark, ["two words"])).first()
    assert row[:-1] == (0, 3, 0, 0, pytest.approx(0)) and -math.inf < row.score < 0
