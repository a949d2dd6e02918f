"""Extract attributes and table cells from saved web pages whose markup is in the ``html`` column."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions import markup
from tallyloom.functions.text import strip_space
from tallyloom.sources.html_tables import cut_tables
from tallyloom.workspace import ensure_min_parallelism

HEADER_ROW = -1


@dataclass(frozen=True)
class Selector:
    """Selects ``attribute`` from the first ``tag`` element that matches the optional ``having`` filter.

    ``having`` is an attribute (name, value) pair. With ``prefix``, the value is matched as a prefix.
    """

    tag: str
    attribute: str
    having: tuple[str, str] | None = None
    prefix: bool = False

    def pick(self, tags: Column) -> Column:
        """Extract the attribute from an array of start tags: null if no tag matches, ``''`` if the match lacks it."""

        def matches(tag: Column) -> Column:
            name_matches = markup.has_tag_name(tag, self.tag)
            return (
                name_matches & markup.has_attribute(tag, *self.having, self.prefix)
                if self.having
                else name_matches
            )

        return markup.attribute(F.get(F.filter(tags, matches), 0), self.attribute)


def select_attributes(pages: DataFrame, selectors: Mapping[str, Selector]) -> DataFrame:
    """Replace ``html`` with one column per selector. Each page is scanned once, however many selectors there are."""
    passthrough_cols = [name for name in pages.columns if name != "html"]
    tags = markup.extract_start_tags(
        F.col("html"), (selector.tag for selector in selectors.values())
    )
    attributes = F.struct(
        *(
            selector.pick(F.col("_tags")).alias(name)
            for name, selector in selectors.items()
        )
    )
    # The inline generator blocks filter pushdown, which would otherwise scan every page a second time.
    return (
        ensure_min_parallelism(pages)
        .select(*passthrough_cols, tags.alias("_tags"))
        .select(*passthrough_cols, F.inline(F.array(attributes)))
    )


def extract_table_cells(
    pages: DataFrame, header_class: str, body_class: str
) -> DataFrame:
    """Explode each page into one row per table cell: ``row_idx``, ``col_idx``, ``row_class``, ``rowspan``, ``cell_text``.

    Header cells are trimmed and have row index ``HEADER_ROW``; body rows are indexed from 0.
    """
    passthrough_cols = [name for name in pages.columns if name != "html"]
    header = F.struct(
        F.lit(None).cast("string").alias("row_class"), F.col("header").alias("cells")
    )
    rows = F.array_prepend(F.coalesce("body", F.array()), header)
    cell_text = F.when(
        F.col("row_idx") == HEADER_ROW, strip_space(F.col("cell_text"))
    ).otherwise(F.col("cell_text"))
    return (
        cut_tables(pages, header_class, body_class)
        .select(*passthrough_cols, F.posexplode(rows).alias("position", "row"))
        .select(
            *passthrough_cols,
            (F.col("position") + HEADER_ROW).alias("row_idx"),
            "row.row_class",
            F.inline("row.cells")
        )
        .select(
            *passthrough_cols,
            "row_idx",
            "col_idx",
            "row_class",
            "rowspan",
            cell_text.alias("cell_text")
        )
    )
