import math
import random
import re
from collections import Counter

import pytest
from xxhash import xxh3_64_intdigest

from tallyloom.llm.examples import sample_labelled_examples
from tallyloom.llm.quality import fit_quality_model
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    spaced_words,
    with_conflicting_columns,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text):
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference(spark, empty):
    rng = random.Random(12)
    texts = [
        "".join(rng.choices("aAé#|  \n\n\r\xa0", k=rng.randint(0, 300)))
        for _ in range(300)
    ]
    unique_words = [f"w{i}" for i in range(50)]
    texts += [
        " ".join(words)
        for words in (
            unique_words,
            unique_words[1:],
            unique_words + ["x"] * 50,
            unique_words + ["x"] * 51,
        )
    ]
    scored_df = fit_quality_model(empty, empty).judge(make_documents_df(spark, texts))
    expected = [
        (doc_id, *reference_metrics(text), not reference_metrics(text)[-1])
        for doc_id, text in enumerate(texts)
    ]
    assert [row[-1] for row in expected[-4:]] == [True, False, True, False]
    assert_same_rows(scored_df.select("doc_id", *METRIC_COLUMNS, "kept"), expected)


def test_log_ratio_compares_smoothed_multinomials_per_ngram(spark):
    model = fit_quality_model(
        make_documents_df(spark, ["good", "bad", "bad", "bad"]),
        make_documents_df(spark, ["good"]),
        smoothing=1,
    )
    ratios_df = model.judge(
        make_documents_df(spark, ["good", "bad", "unseen", "good bad"])
    ).select("doc_id", "log_ratio")
    good_ratio = math.log(2 / 1.25)
    bad_ratio = math.log(1 / 1.75)
    assert_same_rows(
        ratios_df,
        [
            (0, good_ratio),
            (1, bad_ratio),
            (2, 0.0),
            (3, (2 * good_ratio + bad_ratio) / 4),
        ],
    )


def reference_hash_buckets(text, num_buckets):
    """Return the hash buckets of a text's unigrams and bigrams. A token equal to the previous token hashes to 1."""
    tokens = re.findall(
        r"[0-9A-Za-z\x80-\U0010ffff]+|[^0-9A-Za-z\x80-\U0010ffff\s]+", text
    )
    multiplier = 0x9E3779B97F4A7C15
    token_hashes = [
        1 if token == prev_token else xxh3_64_intdigest(token.encode())
        for prev_token, token in zip(["", *tokens], tokens)
    ]
    bigram_hashes = [
        (prev_hash * multiplier + token_hash) * multiplier >> 32
        for prev_hash, token_hash in zip([0, *token_hashes], token_hashes)
    ]
    return [ngram_hash % num_buckets for ngram_hash in token_hashes + bigram_hashes]


def test_log_ratio_matches_reference_hashed_ngram_counts(spark):
    rng = random.Random(23)
    texts = [
        make_random_text(
            rng, rng.randint(1, 90), ("ka", "Lo", "né", "!", ", ")[: 3 + n % 3]
        )
        for n in range(120)
    ]
    corpora = texts[::3], texts
    target_counts, raw_counts = (
        Counter(
            bucket for text in corpus for bucket in reference_hash_buckets(text, 512)
        )
        for corpus in corpora
    )
    scale = target_counts.total() / raw_counts.total()

    def expected_log_ratio(text):
        buckets = reference_hash_buckets(text, 512)
        return sum(
            math.log((target_counts[bucket] + 4) / (raw_counts[bucket] * scale + 4))
            for bucket in buckets
        ) / len(buckets)

    scored_df = fit_quality_model(
        make_documents_df(spark, texts),
        make_documents_df(spark, corpora[0]),
        buckets=512,
    ).judge(make_documents_df(spark, texts))
    assert_same_rows(
        scored_df.select("doc_id", "log_ratio"),
        list(enumerate(map(expected_log_ratio, texts))),
    )


def test_rejects_junk_that_passes_heuristics_and_keeps_unseen_prose(spark):
    rng = random.Random(13)
    # Synthetic junk: all-caps text, navigation menus and repeated words.
    corruptions = [
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} |",
        lambda word: f"{word} {word}",
    ]
    junk_texts = [
        " ".join(map(corrupt, dict.fromkeys(make_random_text(rng, 150).split())))
        for corrupt in corruptions * 20
    ]
    trusted_texts, unseen_texts = (
        [make_random_text(rng, 200) for _ in range(200)] for _ in range(2)
    )
    corpus_df = make_documents_df(spark, junk_texts + trusted_texts + unseen_texts)
    scored_df = fit_quality_model(
        corpus_df, make_documents_df(spark, trusted_texts)
    ).judge(corpus_df)
    assert_same_rows(
        scored_df.select("doc_id", "base_failed", "kept"),
        [(n, False, n >= len(junk_texts)) for n in range(460)],
    )


def test_weights_are_equivalent_to_repeated_rows(spark):
    corpus_df = make_documents_df(spark, ["good", "fine", "bad", "bad", "bad", "bad"])
    rows = [("good", 0.003), ("fine", 0.001), ("bad", 0.0), ("bad", None)]
    weighted_model = fit_quality_model(
        corpus_df,
        spark.createDataFrame(rows, "text string, share double"),
        trusted_weight="share",
    )
    repeated_model = fit_quality_model(
        corpus_df, make_documents_df(spark, ["good", "good", "good", "fine"])
    )
    assert (
        weighted_model.log_ratios.value.tolist()
        == repeated_model.log_ratios.value.tolist()
    )


def test_keeps_good_text_whose_duplicates_are_a_third_of_the_corpus(spark):
    rng = random.Random(14)
    corpus_df = make_documents_df(
        spark,
        [make_random_text(rng, 100)] * 300
        + [make_random_text(rng, 100) for _ in range(600)],
    )
    labels_df = spark.range(0, 900, 2).selectExpr("id AS doc_id", "1 AS label")
    trusted_df = sample_labelled_examples(
        corpus_df, labels_df.union(labels_df), 100_000, count_copies=True
    )
    weights = sorted(row.weight for row in trusted_df.collect())
    assert (
        len(weights) < 300
        and weights[-1] == 150
        and sum(weights) == pytest.approx(450, rel=0.15)
    )
    assert (
        fit_quality_model(corpus_df, trusted_df, trusted_weight="weight")
        .judge(corpus_df)
        .filter("not kept")
        .count()
        == 0
    )


def test_handles_edge_case_rows_and_conflicting_columns(odd):
    documents_df = with_conflicting_columns(
        odd, "n_words", "kept", "log_ratio", "bucket"
    )
    scored_df = (
        fit_quality_model(documents_df, documents_df)
        .judge(documents_df)
        .select("doc_id", "bucket", *METRIC_COLUMNS, "log_ratio")
    )
    assert_same_rows(
        scored_df,
        [
            (doc_id, "extra", *reference_metrics(text), 0.0)
            for doc_id, text, _ in make_edge_case_rows()
        ],
    )


def test_empty_input_returns_no_rows(odd, empty):
    assert fit_quality_model(odd, empty).judge(empty).collect() == []
