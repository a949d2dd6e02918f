import random

import pytest

from tallyloom.llm.licenses import LicenseNotice, find_license_notices
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    alphanumeric_words,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[i] + (source_char != target_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force_license_matches(text, notices):
    words, matches = alphanumeric_words(text), []
    spans = [(start, end) for end in range(len(words) + 1) for start in range(end)]
    candidates = [
        (
            edit_distance(" ".join(words[start:end]), notice.phrase),
            start,
            end,
            notice_index,
        )
        for notice_index, notice in enumerate(notices)
        for start, end in spans
    ]
    for edits, start, end, notice_index in sorted(candidates):
        is_disjoint = all(
            end <= match_start or match_end <= start
            for _, _, match_start, match_end in matches
        )
        if edits == 0 or (edits <= notices[notice_index].max_edits and is_disjoint):
            matches.append((notices[notice_index].label, edits, start, end))
    return matches


def test_seeded_search_matches_brute_force(spark):
    notices = [
        LicenseNotice("periodic", "ab ab ab", 2),
        LicenseNotice("long", "abba b aab", 3),
        LicenseNotice("exact", "b b", 0),
    ]
    rng = random.Random(2)
    texts = ["".join(rng.choices("aAbb  ,", k=rng.randint(0, 40))) for _ in range(300)]
    result_df = find_license_notices(
        make_documents_df(spark, texts), notices
    ).selectExpr("doc_id", "inline(notices)")
    expected = [
        (doc_id, *match)
        for doc_id, text in enumerate(texts)
        for match in brute_force_license_matches(text, notices)
    ]
    assert {edits for _, _, edits, _, _ in expected} == {0, 1, 2, 3}
    assert_same_rows(
        result_df.select("doc_id", "label", "edits", "start_word", "end_word"), expected
    )


def test_fuzzy_matches_report_offsets_in_original_text(spark):
    # Synthetic texts with intentional misspellings.
    texts = [
        "😀 Née: released UNDER  the\nM1T Licence!",
        make_random_text(random.Random(3), 50_000) + " (Apache License, Version 2.0)",
        "Apache License, Version 1.1, and under CC BY-ND.",
        "He is under the car, license in hand; abcc by nc.",
    ]
    matches = (
        find_license_notices(make_documents_df(spark, texts))
        .selectExpr("doc_id", "text", "inline(notices)")
        .collect()
    )
    assert sorted(
        (row.doc_id, row.label, row.edits, row.text[row.start_char : row.end_char])
        for row in matches
    ) == [
        (0, "mit", 2, "UNDER  the\nM1T Licence"),
        (1, "apache-2", 0, "Apache License, Version 2"),
        (2, "apache-1", 0, "Apache License, Version 1"),
        (2, "cc-by-nd", 0, "CC BY-ND"),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(odd):
    result_df = find_license_notices(
        with_conflicting_columns(odd, "n_words", "NOTICES", "label")
    )
    expected = [
        (doc_id, source, "extra", len(alphanumeric_words(text)), [])
        for doc_id, text, source in make_edge_case_rows()
    ]
    assert_same_rows(
        result_df.select("doc_id", "source", "label", "n_words", "notices"), expected
    )


def test_handles_empty_documents_or_notices(spark, empty):
    assert find_license_notices(empty).collect() == []
    assert (
        find_license_notices(make_documents_df(spark, ["cc by nc"]), []).first().notices
        == []
    )


def test_rejects_phrase_too_short_for_seeds(empty):
    with pytest.raises(ValueError, match="longer"):
        find_license_notices(empty, [LicenseNotice("short", "ab", 2)])


def test_similar_license_names_get_distinct_labels(spark):
    texts = [
        "Under the MPL license.",
        "Under the MPL licence.",
        "Under the MIT licence.",
    ]
    result_df = find_license_notices(make_documents_df(spark, texts)).selectExpr(
        "doc_id", "explode(notices.label)"
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, "mpl"),
        (1, "mpl"),
        (2, "mit"),
    ]


def test_known_abbreviations_do_not_fuzzy_match_each_other(spark):
    names = ["agpl", "bsd", "bsl", "epl", "gpl", "isc", "lgpl", "mit", "mpl"]
    texts = [
        f"Released under the {name.upper()} {word}."
        for name in names
        for word in ("license", "licence")
    ]
    result_df = find_license_notices(make_documents_df(spark, texts)).selectExpr(
        "doc_id", "explode(notices.label)"
    )
    assert_same_rows(
        result_df, [(doc_id, names[doc_id // 2]) for doc_id in range(len(texts))]
    )


def test_unknown_names_and_versions_do_not_fuzzy_match_known_licenses(spark):
    unknown_license_texts = [
        f"Use only under the {name} license."
        for name in ("site", "main", "SIL", "EUPL", "CPL", "OSL", "MITRE")
    ]
    # These misspellings are intentional.
    misspelled_texts = [
        "under the rnit license",
        "under the 8SD license",
        "Apahe license version 2",
    ]
    texts = [*unknown_license_texts, "Apache License Version 3", *misspelled_texts]
    result_df = find_license_notices(make_documents_df(spark, texts)).selectExpr(
        "doc_id", "explode(notices.label)"
    )
    assert_same_rows(result_df, [(8, "mit"), (9, "bsd"), (10, "apache-2")])


def test_rejects_name_that_is_not_a_whole_word_in_phrase(empty):
    with pytest.raises(ValueError, match="whole words"):
        find_license_notices(
            empty, [LicenseNotice("gpl", "under the lgpl", 1, name="gpl")]
        )
