"""Detect license notices in text, tolerating typos and OCR errors.

A phrase that allows k edits is split into k + 1 seeds, at least one of which must match exactly. An Aho-Corasick
automaton finds all seeds in a single pass, so the expensive fuzzy matcher only runs on the few words around each hit.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise, product
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tallyloom.llm.batches import make_text_udf, with_struct_fields
from tallyloom.llm.words import ALPHANUMERIC, word_char_spans


class LicenseNotice(NamedTuple):
    """A ``phrase`` that identifies the license ``label``, and the maximum edit distance allowed for a match.

    A single edit can turn an abbreviation or version into that of another license, so a match must also contain
    ``name`` as whole words, allowing only homoglyph substitutions.
    """

    label: str
    phrase: str
    max_edits: int
    name: str = ""


# Standard wording of common licenses. Short phrases allow few edits to avoid false positives on ordinary text.
NOTICES = (
    LicenseNotice("agpl", "gnu affero general public license", 3),
    LicenseNotice("agpl", "under the agpl license", 1, name="agpl"),
    LicenseNotice("all-rights-reserved", "all rights reserved", 2),
    LicenseNotice("apache-1", "apache license version 1", 0),
    LicenseNotice("apache-2", "apache license version 2", 2, name="2"),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("bsd", "under the bsd license", 1, name="bsd"),
    LicenseNotice("bsl", "under the bsl license", 1, name="bsl"),
    LicenseNotice("cc-by", "cc by 4 0", 0),
    LicenseNotice("cc-by-nc", "cc by nc", 0),
    LicenseNotice("cc-by-nc", "under cc by nc", 1, name="nc"),
    LicenseNotice("cc-by-nc", "creative commons attribution noncommercial", 2),
    LicenseNotice("cc-by-nd", "cc by nd", 0),
    LicenseNotice("cc-by-sa", "cc by sa", 0),
    LicenseNotice("cc-by-sa", "creative commons attribution sharealike", 3),
    LicenseNotice("cc0", "cc0 1 0 universal", 1, name="cc0"),
    LicenseNotice("epl", "eclipse public license", 2),
    LicenseNotice("epl", "under the epl license", 1, name="epl"),
    LicenseNotice("gpl", "gnu general public license", 2, name="gnu"),
    LicenseNotice("gpl", "under the gpl license", 1, name="gpl"),
    LicenseNotice("isc", "under the isc license", 1, name="isc"),
    LicenseNotice("lgpl", "gnu lesser general public license", 3),
    LicenseNotice("lgpl", "under the lgpl license", 1, name="lgpl"),
    LicenseNotice("mit", "under the mit license", 2, name="mit"),
    LicenseNotice("mit", "permission is hereby granted free of charge", 4),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("mpl", "under the mpl license", 1, name="mpl"),
)
# Characters that OCR commonly confuses, mapped to a canonical form.
HOMOGLYPHS = {
    "1": "i",
    "l": "i",
    "0": "o",
    "2": "z",
    "5": "s",
    "6": "g",
    "8": "b",
    "rn": "m",
}

_RESULT_SCHEMA = (
    "n_words bigint, notices array<struct<label string, phrase string, edits int, similarity double, "
    "start_word bigint, end_word bigint, start_char bigint, end_char bigint>>"
)
_NORMALIZATION_TABLE = bytes(
    byte if ALPHANUMERIC[byte] else 0x20 for byte in range(256)
).lower()


def find_license_notices(
    documents: DataFrame,
    notices: Sequence[LicenseNotice] = NOTICES,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words`` and the ``notices`` found in each row's full text, ordered by position. Requires no shuffle.

    Texts and phrases are normalized to ASCII-lowercased alphanumeric words separated by single spaces. A match is a
    sequence of whole words that is within ``max_edits`` byte insertions, deletions or substitutions of the phrase and
    contains the notice's ``name``. Each match has a ``label``, ``phrase``, ``edits``, a ``similarity`` of at most 1,
    and zero-based, end-exclusive spans in words and in code points of the original text. All exact matches are
    reported. A fuzzy match is dropped in favor of an overlapping match with fewer edits, with ties broken by start
    position, end position and then order in ``notices``.

    Null or empty text has no words and no notices. Rows are scanned independently, including duplicates, and empty
    input gives empty output. Other columns pass through unchanged, including nulls, except that existing ``n_words``
    and ``notices`` columns are overwritten.
    """
    for notice in notices:
        if not 0 <= notice.max_edits < len(_normalize_text(notice.phrase.encode())):
            raise ValueError(
                f"A phrase must be longer than the edits that it allows: {notice}"
            )
        if not _contains_license_name(_normalize_text(notice.phrase.encode()), notice):
            raise ValueError(f"A name must be whole words of its phrase: {notice}")
    return with_struct_fields(
        documents,
        make_text_udf(partial(_scan_texts, tuple(notices)), _RESULT_SCHEMA)(text_col),
    )


def _normalize_text(text: bytes) -> str:
    """Join the lowercased alphanumeric words with single spaces, decoding each byte as one character."""
    return b" ".join(text.translate(_NORMALIZATION_TABLE).split()).decode("latin-1")


def _contains_license_name(normalized_text: str, notice: LicenseNotice) -> bool:
    padded_text = f" {normalized_text} "
    padded_name = f" {_normalize_text(notice.name.encode())} "
    for homoglyph, canonical in HOMOGLYPHS.items():
        padded_text = padded_text.replace(homoglyph, canonical)
        padded_name = padded_name.replace(homoglyph, canonical)
    return not notice.name or padded_name in padded_text


class _Match(NamedTuple):
    edits: int
    start: int
    end: int
    notice: int


class _NoticeMatcher:
    """Finds license notices in normalized text padded with a leading and a trailing space."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        self.notices = notices
        self.phrases = [_normalize_text(notice.phrase.encode()) for notice in notices]
        self.limits = [notice.max_edits for notice in notices]
        positions_by_seed = defaultdict(list)
        for notice_idx, (phrase, max_edits) in enumerate(
            zip(self.phrases, self.limits)
        ):
            for start, end in pairwise(
                len(phrase) * i // (max_edits + 1) for i in range(max_edits + 2)
            ):
                positions_by_seed[phrase[start:end]].append((notice_idx, end))
        self.seeds = ahocorasick.Automaton()
        for seed, positions in positions_by_seed.items():
            self.seeds.add_word(seed, positions)
        self.seeds.make_automaton()

    def _candidates(self, normalized_text: str) -> Iterator[tuple[int, int, int]]:
        """Yield word-aligned spans around seed hits, with both ends within ``max_edits`` of their expected offsets."""
        hits = self.seeds.iter(normalized_text) if self.phrases else ()
        for notice_idx, start in {
            (notice_idx, hit_end + 1 - end)
            for hit_end, positions in hits
            for notice_idx, end in positions
        }:
            shifts = range(-self.limits[notice_idx], self.limits[notice_idx] + 1)
            left_boundaries, right_boundaries = (
                [
                    offset + shift
                    for shift in shifts
                    if offset + shift >= 0
                    and normalized_text.startswith(" ", offset + shift)
                ]
                for offset in (start - 1, start + len(self.phrases[notice_idx]))
            )
            yield from (
                (left + 1, right, notice_idx)
                for left, right in product(left_boundaries, right_boundaries)
                if left < right
            )

    def _verified(self, normalized_text: str) -> Iterator[_Match]:
        for start, end, notice_idx in set(self._candidates(normalized_text)):
            if not _contains_license_name(
                normalized_text[start:end], self.notices[notice_idx]
            ):
                continue
            phrase = regex.escape(self.phrases[notice_idx])
            for edits in range(self.limits[notice_idx] + 1):
                if regex.fullmatch(
                    f"(?:{phrase}){{e<={edits}}}", normalized_text[start:end]
                ):
                    yield _Match(edits, start, end, notice_idx)
                    break

    def matches(self, normalized_text: str) -> list[_Match]:
        """Return all exact matches, plus the best fuzzy matches that do not overlap another selected match."""
        selected, covered_offsets = [], set()
        for match in sorted(self._verified(normalized_text)):
            if not match.edits or covered_offsets.isdisjoint(
                range(match.start, match.end)
            ):
                selected.append(match)
                covered_offsets.update(range(match.start, match.end))
        return sorted(
            selected, key=lambda match: (match.start, match.end, match.notice)
        )


def _scan_texts(notices: Sequence[LicenseNotice], texts: pa.Array) -> dict[str, list]:
    matcher = _NoticeMatcher(notices)

    def build_notice_records(
        text: bytes, normalized_text: str, matches: list[_Match]
    ) -> Iterator[tuple]:
        space_offsets = np.flatnonzero(
            np.frombuffer(normalized_text.encode("latin-1"), np.uint8) == 0x20
        )
        spans = word_char_spans(text)
        for edits, start, end, notice_idx in matches:
            label, phrase, *_ = notices[notice_idx]
            start_word, end_word = np.searchsorted(space_offsets, [start - 1, end])
            similarity = 1 - edits / len(matcher.phrases[notice_idx])
            yield label, phrase, edits, similarity, start_word, end_word, spans[
                start_word, 0
            ], spans[end_word - 1, 1]

    word_counts, notices_per_text = [], []
    for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist():
        normalized_text = f" {_normalize_text(text)} "
        matches = matcher.matches(normalized_text)
        word_counts.append(
            normalized_text.count(" ") - 1 if len(normalized_text) > 2 else 0
        )
        notices_per_text.append(
            list(build_notice_records(text, normalized_text, matches))
            if matches
            else []
        )
    return {"n_words": word_counts, "notices": notices_per_text}
