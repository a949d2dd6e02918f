from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm.batches import lengths_to_offsets, segment_sums, chunk_slices
from tallyloom.llm.words import (
    ALPHANUMERIC,
    WHITESPACE_DELIMITED,
    Words,
    word_char_spans,
    lookup_sorted,
)
from tests.llm.corpus import alphanumeric_words, lower_ascii, spaced_words

TEXT_STRATEGY = st.text("aZ9 \n\t\x00\x1c\x85\xa0,_É😀", max_size=30)


def unpack_words(words):
    flat_words = [
        word.decode() for word in words.vocabulary.take(words.ids).to_pylist()
    ]
    return [flat_words[start:end] for start, end in pairwise(words.offsets)]


@settings(deadline=None)
@given(st.lists(st.none() | TEXT_STRATEGY, min_size=1))
def test_tokenization_matches_regex_reference(texts):
    sliced = pa.array(["not read", *texts], pa.string())[1:]
    assert unpack_words(Words.of(sliced, ALPHANUMERIC)) == list(
        map(alphanumeric_words, texts)
    )
    assert unpack_words(Words.of(sliced, WHITESPACE_DELIMITED, lower=False)) == list(
        map(spaced_words, texts)
    )


@settings(deadline=None)
@given(TEXT_STRATEGY)
def test_word_spans_use_code_point_offsets(text):
    assert [
        lower_ascii(text[start:end]) for start, end in word_char_spans(text.encode())
    ] == alphanumeric_words(text)


@settings(deadline=None)
@given(st.lists(st.integers(0, 30)), st.integers(1, 20))
def test_chunk_slices_cover_all_segments_and_respect_limit(lengths, limit):
    chunks = [
        lengths[chunk_slice]
        for chunk_slice in chunk_slices(lengths_to_offsets(lengths), limit)
    ]
    assert sum(chunks, []) == lengths
    assert all(sum(chunk[:-1]) < limit for chunk in chunks)


def test_empty_segments_sum_to_zero():
    assert segment_sums(np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        4,
        0,
    ]


def test_lookup_returns_zero_for_missing_keys():
    assert lookup_sorted(
        np.array([2, 5]), np.array([20, 50]), np.array([9, 5, 1, 2, 3])
    ).tolist() == [0, 50, 0, 20, 0]
