"""Test source divergence against a brute-force count of every term for every source. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyloom.llm import divergence, jobs, jobs_sql
from tallyloom.llm.divergence import distinct_texts, compute_source_divergence
from tests.helpers import assert_same_rows, run_duckdb_query
from tests.llm.corpus import (
    lower_ascii,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)

SCHEMA = "text string, lang string, source string"


def brute_force_divergence(rows, min_documents=10, weight=1):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def chi_square_distance(p, q):
        return (p - q) ** 2 // (p + q)

    def compute_distribution(counts, vocabulary):
        total = sum(weight * counts[term] + 2 for term in vocabulary)
        return {
            term: 1 + 10**9 * (weight * counts[term] + 2) // total
            for term in vocabulary
        }

    for lang, counts_by_source in term_counts.items():
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if weight * doc_freq >= min_documents
        ]
        baseline = compute_distribution(
            sum(counts_by_source.values(), Counter()), vocabulary
        )
        distributions = {
            source: compute_distribution(counts, vocabulary)
            for source, counts in counts_by_source.items()
        }
        for source, p in distributions.items():
            pairs = {
                other: sum(chi_square_distance(p[t], q[t]) for t in vocabulary)
                for other, q in distributions.items()
                if other != source
            }
            terms = {
                t: chi_square_distance(p[t], baseline[t])
                for t in vocabulary
                if counts_by_source[source][t] and p[t] > baseline[t]
            }
            for part, values, limit in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(
                    values.items(), key=lambda item: (-item[1], item[0].encode())
                )[:limit]
                yield from (
                    (lang, source, part, *item, rank)
                    for rank, item in enumerate(ranked, 1)
                )


def make_corpus():
    """Build rows with source-specific words, texts duplicated across sources and languages, and one hot key."""
    rng = random.Random(8)
    source_syllables = {
        "web": ("ka", "lo", "Mi"),
        "Web": ("ka", "né", "É"),
        "😀": ("lo", "ru"),
        "～": ("lo", "ru"),
        None: ("ka",),
    }
    rows = [
        (make_random_text(rng, 25, syllables), rng.choice(["en", "fr", "", None]), s)
        for s, syllables in [*source_syllables.items()] * 60
    ]
    rows += [
        (text, rng.choice(["en", "fr"]), rng.choice([*source_syllables, ""]))
        for text, _, _ in rows[:40] * 3
    ]
    rows += [
        ("Hot text, hot_text 2 times", "en", rng.choice(["web", "web", "spam"]))
        for _ in range(200)
    ]
    rows += [(None, "en", "silent"), ("123", "en", "digits")]
    rows += [("rare", "xx", "one"), ("", "xx", "two"), ("a", "yy", "only")]
    return rows + [(text, "en", source) for _, text, source in make_edge_case_rows()]


@pytest.mark.parametrize("min_documents", [1, 10])
def test_edge_case_rows_match_brute_force(spark, min_documents):
    documents_df = with_conflicting_columns(
        spark.createDataFrame(make_corpus(), SCHEMA),
        "digest",
        "count",
        "term",
        "copies",
    )
    assert_same_rows(
        compute_source_divergence(documents_df, min_documents),
        list(brute_force_divergence(make_corpus(), min_documents)),
    )


def test_result_is_unchanged_without_broadcast_joins(spark, nothing_broadcast):
    assert_same_rows(
        compute_source_divergence(spark.createDataFrame(make_corpus(), SCHEMA)),
        list(brute_force_divergence(make_corpus())),
    )


def test_deduplicates_texts_per_language_before_tokenizing(spark):
    rows = [("a b", "en", "x")] * 3 + [
        ("a b", "en", "y"),
        ("a b", "fr", "x"),
        (None, "en", None),
        ("", "en", ""),
    ]
    distinct_rows = distinct_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((row.lang, row.text, dict(row.copies)) for row in distinct_rows) == [
        ("en", "", {"": 2}),
        ("en", "a b", {"x": 3, "y": 1}),
        ("fr", "a b", {"x": 1}),
    ]


def test_counts_each_text_once_per_source_when_count_copies_is_false(spark):
    distinct_rows = {
        (text or "", lang or "", source or "") for text, lang, source in make_corpus()
    }
    actual = compute_source_divergence(
        spark.createDataFrame(make_corpus(), SCHEMA), count_copies=False
    ).collect()
    assert_same_rows(actual, list(brute_force_divergence(distinct_rows)))
    assert "hot" in {row[3] for row in brute_force_divergence(make_corpus())} - {
        row.item for row in actual
    }


def test_counts_in_the_trillions_stay_exact(spark, monkeypatch):
    rows, weight = make_corpus()[:50], 10**12 + 1
    scaled_copies = F.transform(
        "copies", lambda entry: entry.withField("count", entry["count"] * weight)
    )
    monkeypatch.setattr(
        divergence,
        "distinct_texts",
        lambda df: distinct_texts(df).withColumn("copies", scaled_copies),
    )
    assert_same_rows(
        compute_source_divergence(spark.createDataFrame(rows, SCHEMA)),
        list(brute_force_divergence(rows, weight=weight)),
    )


def test_empty_input_returns_no_rows(spark):
    assert compute_source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_report_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(
        sample_dir,
        jobs_sql.DIVERGENCE_REPORT_SQL,
        documents=jobs.read_corpus_table(spark, sample_dir),
    )
    report_df = jobs.divergence_report(spark, sample_dir)
    assert dict(report_df.dtypes) == dict.fromkeys(expected.column_names, "string") | {
        "value": "bigint",
        "rank": "int",
    }
    assert_same_rows(report_df, expected)
