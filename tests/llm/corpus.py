"""Small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa

LONG_TEXT_WORD_COUNT = 60_000
DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def make_random_text(
    rng, num_words, syllables=("ka", "lo", "mi", "né", "ru", "sa", "to", "ve")
):
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_edge_case_rows():
    """Return rows with nulls in every column, empty and very long texts, unusual characters, and duplicate IDs and rows."""
    rng = random.Random(1)
    duplicate_text = make_random_text(rng, 80)
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\r\n\v\f ", None),
        (4, "One", "b"),
        (
            5,
            "ÉCOLE\u00a0Straße İ 😀 \x00 \x1c\x85 ไทย, a-b_c\nline\n\n \nline\n \n#$ <|endoftext|>",
            "é",
        ),
        (6, make_random_text(rng, LONG_TEXT_WORD_COUNT), "a"),
        (7, "x" * 200_000, "b"),
        (8, duplicate_text, "b"),
        (8, duplicate_text, "b"),
        (8, make_random_text(rng, 80), "b"),
        (9, duplicate_text, None),
        (None, make_random_text(rng, 80), "a"),
        (None, None, None),
    ]


def make_documents_df(spark, rows, partitions=3):
    """Build a DataFrame from ``(doc_id, text[, source])`` tuples, or from plain texts with IDs assigned from 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df, *names):
    """Add string columns with the given names, plus two whose names need quoting."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*names, "a.b c", "d``e"))
    )
