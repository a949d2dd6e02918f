"""Format conversations as training text with a loss mask, and parse them back, using only native Spark expressions."""

import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.running import nearest_non_null, with_running_measures, total

_EMPTY_BLOCKS_SQL = "cast(array() as array<struct<role: string, texts: array<string>>>)"
_EMPTY_LOSS_MASK_SQL = "named_struct('offset', 0, 'spans', cast(array() as array<struct<start: int, length: int>>))"
_TIEBREAK_CHARS = 64
_CHUNK_CHARS = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that delimit a role block: ``opening``, the role, ``message`` plus text for each turn, then ``closing``.

    Markers inside a text are escaped by inserting a backslash after their first character. Markers that already look
    escaped get one more backslash, so escaping is reversible. All other text, including backslashes, is unchanged.
    """

    opening: str = "<turn>"
    message: str = "<text>"
    closing: str = "</turn>"

    def __post_init__(self):
        markers = astuple(self)
        if not all(re.fullmatch(r"<[^<\\]+", marker) for marker in markers):
            raise ValueError(
                "A marker must start with '<', and have no other '<' and no backslash."
            )
        if any(
            marker.startswith(prefix) for marker, prefix in permutations(markers, 2)
        ):
            raise ValueError("No marker may start with another.")

    @property
    def _before_marker_name(self) -> str:
        return (
            r"(?=\\*+(?:"
            + "|".join(rf"\Q{marker[1:]}\E" for marker in astuple(self))
            + "))"
        )

    def escape(self, text: Column) -> Column:
        """Escape any markers in the text."""
        return F.regexp_replace(text, "<" + self._before_marker_name, r"<\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(text, r"<\\" + self._before_marker_name, "<")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text into its original turns (``role``, ``text``), splitting turns that share a block."""

        def parse_block(block: Column) -> Column:
            role = F.substring(
                F.substring_index(block, self.message, 1),
                len(self.opening) + 1,
                F.length(block),
            )
            parts = F.split(block, rf"\Q{self.message}\E")
            return F.zip_with(
                F.array_repeat(self.unescape(role), F.size(parts) - 1),
                F.filter(parts, lambda _, index: index > 0),
                lambda turn_role, text: F.struct(
                    turn_role.alias("role"), self.unescape(text).alias("text")
                ),
            )

        return F.flatten(
            F.transform(
                F.array_remove(F.split(formatted, rf"\Q{self.closing}\E\n"), ""),
                parse_block,
            )
        )

    def read_masked(self, formatted: Column, spans: Column) -> Column:
        """Extract the original, unescaped texts covered by a loss mask.

        Indexing by code point requires a linear scan, so each span is read only from the chunks around it.
        """

        def extract_span(chunks: Column, span: Column) -> Column:
            first_chunk, num_chunks = (
                (span[name] / _CHUNK_CHARS).cast("int") for name in ("start", "length")
            )
            context = F.array_join(F.slice(chunks, first_chunk + 1, num_chunks + 2), "")
            return self.unescape(
                F.substring(context, span["start"] % _CHUNK_CHARS + 1, span["length"])
            )

        wrapped_chunks = F.array(
            F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
        )
        return F.transform(
            wrapped_chunks,
            lambda chunks: F.transform(spans, lambda span: extract_span(chunks, span)),
        )[0]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 128,
) -> DataFrame:
    """Format turns (``conv_id``, ``turn``, ``role``, ``text``) as one ``formatted`` text per ``conv_id``.

    Consecutive turns with the same role share a block. ``loss_spans`` holds the zero-based ``start`` and ``length``,
    in code points, of each text from ``trained_roles``. Long conversations are sorted, merged and escaped in parallel,
    in parts of ``turns_per_part`` turns, and only concatenated at the end. The part size does not affect the result.

    Turns are ordered by number, nulls last. Ties are broken by role, then the first 64 characters of the text, then
    its hash. Duplicate rows are kept, and a null role or text is treated as empty. Each conversation must fit in a
    Spark string (2 GB). Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input
    produces empty output.
    """
    turns = turns.select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    tiebreakers = {
        "text_start": F.substring("text", 1, _TIEBREAK_CHARS),
        "text_hash": F.xxhash64("text"),
    }
    indexed_turns = with_running_measures(
        turns.withColumns(tiebreakers),
        ["conv_id"],
        ["unnumbered", "turn", "role", *tiebreakers],
        before={"place": total(F.lit(1)), "role_before": nearest_non_null("role")},
        min_slice_rows=4 * turns_per_part,
    )
    parts = indexed_turns.groupBy(
        "conv_id", F.expr(f"place div {turns_per_part}").alias("part")
    ).agg(
        F.sort_array(
            F.collect_list(F.struct("place", "role_before", "role", "text"))
        ).alias("turns")
    )

    def format_block(block: Column, index: Column) -> Column:
        prev_role = F.col("turns")[0]["role_before"]
        opening = F.concat(F.lit(template.opening), template.escape(block["role"]))
        transition = F.concat(F.lit(template.closing + "\n"), opening)
        prefix = F.when((index > 0) | (prev_role != block["role"]), transition).when(
            prev_role.isNull(), opening
        )
        return _block_segments(prefix.otherwise(""), block, template, trained_roles)

    segments = F.flatten(
        F.transform(
            F.aggregate("turns", F.expr(_EMPTY_BLOCKS_SQL), _append_turn), format_block
        )
    )
    formatted_parts = parts.select("conv_id", "part", segments.alias("pieces")).select(
        "conv_id",
        "part",
        F.array_join("pieces.text", "").alias("text"),
        F.aggregate("pieces", F.expr(_EMPTY_LOSS_MASK_SQL), _extend_loss_mask).alias(
            "mask"
        ),
    )
    return _concat_parts(formatted_parts, template)


def _concat_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Concatenate each conversation's parts, shift their spans by the part offset, and close the last block."""
    start = F.sum("mask.offset").over(
        Window.partitionBy("conv_id").orderBy("part")
    ) - F.col("mask.offset")
    spans = F.transform(
        "mask.spans",
        lambda span: span.withField("start", span["start"] + F.col("start")),
    )
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("part", "text", spans.alias("spans")))
    ).alias("parts")
    conversations = (
        parts.withColumn("start", start.cast("int"))
        .groupBy("conv_id")
        .agg(sorted_parts)
    )
    return conversations.select(
        "conv_id",
        F.concat(F.array_join("parts.text", ""), F.lit(template.closing + "\n")).alias(
            "formatted"
        ),
        F.flatten("parts.spans").alias("loss_spans"),
    )


def _append_turn(blocks: Column, turn: Column) -> Column:
    """Append a turn to the last block if the roles match; otherwise start a new block."""
    last_block = F.try_element_at(blocks, F.lit(-1))
    extended_block = last_block.withField(
        "texts", F.array_append(last_block["texts"], turn["text"])
    )
    new_block = F.struct(
        turn["role"].alias("role"), F.array(turn["text"]).alias("texts")
    )
    merged = F.concat(F.slice(blocks, 1, F.size(blocks) - 1), F.array(extended_block))
    return F.when(last_block["role"] == turn["role"], merged).otherwise(
        F.concat(blocks, F.array(new_block))
    )


def _block_segments(
    prefix: Column, block: Column, template: ChatTemplate, trained_roles: Sequence[str]
) -> Column:
    """Return a block's formatted ``text`` segments, starting with ``prefix``, each with a ``trained`` flag."""

    def make_segment(text: Column | str, trained: Column | bool = False) -> Column:
        return F.struct(F.lit(text).alias("text"), F.lit(trained).alias("trained"))

    def format_message(text: Column) -> Column:
        return F.array(
            make_segment(template.message),
            make_segment(template.escape(text), block["role"].isin(*trained_roles)),
        )

    return F.concat(
        F.array(make_segment(prefix)),
        F.flatten(F.transform(block["texts"], format_message)),
    )


def _extend_loss_mask(mask: Column, piece: Column) -> Column:
    span = F.struct(
        mask["offset"].alias("start"), F.length(piece["text"]).alias("length")
    )
    spans = F.when(piece["trained"], F.array_append(mask["spans"], span)).otherwise(
        mask["spans"]
    )
    return F.struct(
        (mask["offset"] + F.length(piece["text"])).alias("offset"), spans.alias("spans")
    )


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute checksums for comparison with the source or another export.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256`` over each turn's role and text, both newline-terminated;
    ``loss_chars`` and ``loss_sha256`` for the texts covered by the loss mask; and ``formatted_chars``.
    """
    text = F.col("formatted")
    masked_text = F.array_join(template.read_masked(text, F.col("loss_spans")), "")
    parsed = formatted.withColumns(
        {"turns": template.read_turns(text), "masked": masked_text}
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        F.length(text).cast("long").alias("formatted_chars"),
    )
