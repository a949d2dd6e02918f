"""Extract start tags and attributes from raw HTML using Spark's built-in regex functions.

No DOM is built, so unclosed tags are tolerated. The patterns are valid in both Java and Python, and use
possessive quantifiers to keep matching linear in the page length.
"""

import html
import re
import sys
from collections.abc import Iterable
from html.entities import html5

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Comments, scripts and styles, whose content must not be parsed as markup. Unclosed ones extend to the end of the page.
IGNORED_HTML_PATTERN = (
    r"!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|script(?=[\s/>]).*?(?:</script(?=[\s/>])[^>]*+>?|\Z)"
    r"|style(?=[\s/>]).*?(?:</style(?=[\s/>])[^>]*+>?|\Z)"
)
TAG_NAME_PATTERN = r"[a-zA-Z][^\s/>]*+"
ATTRIBUTE_NAME_PATTERN = r"[^\s/>][^\s/>=]*+"
ATTRIBUTE_VALUE_PATTERN = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
ATTRIBUTES_PATTERN = rf"(?:[^>=]++|=\s*+{ATTRIBUTE_VALUE_PATTERN})*+"

_ENTITY_RE = re.compile(
    r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|([a-zA-Z][a-zA-Z0-9]*[;=]?))"
)


def unescape_attribute(value: str) -> str:
    """Decode HTML entities using browser rules for attribute values, which leave ``?a=1&copy=2`` unchanged."""
    return _ENTITY_RE.sub(
        lambda match: (
            html.unescape(match[0])
            if match[1] is None or match[1] in html5
            else match[0]
        ),
        value,
    )


def _unescape_batch(values: pa.Array) -> pa.Array:
    decoded = [
        unescape_attribute(value) if value and "&" in value else value
        for value in values.to_pylist()
    ]
    return pa.array(decoded, pa.string())


def _attribute_prefix_pattern(name: str) -> str:
    """Build a regex matching from the start of a tag through the name of its first attribute called ``name``."""
    target_name = rf"(?i:{re.escape(name)})(?=[\s/>=])"
    other_attribute = rf"[\s/]*+(?!{target_name}){ATTRIBUTE_NAME_PATTERN}(?:\s*+=\s*+{ATTRIBUTE_VALUE_PATTERN})?+"
    return rf"\A<{TAG_NAME_PATTERN}(?:{other_attribute})*+[\s/]*+{target_name}"


def _char_or_entity_pattern(char: str, plain: bool = True) -> str:
    """Build a regex matching a character's HTML entities and, if ``plain`` is true, the literal character."""
    code_point = ord(char)
    alternatives = [
        f"&{name}"
        for name, decoded in html5.items()
        if decoded == char and name.endswith(";")
    ]
    alternatives += [
        rf"&#0*{code_point}(?![0-9]);?+",
        rf"(?i:&#x0*{code_point:x}(?![0-9a-f]));?+",
    ]
    return f"(?>{'|'.join(alternatives + [re.escape(char)] * plain)})"


def extract_start_tags(page: Column, tag_names: Iterable[str]) -> Column:
    """Extract the raw start tags that match any of ``tag_names``, in document order."""
    names_pattern = "|".join(re.escape(name) for name in sorted(set(tag_names)))
    pattern = rf"(?is)(?=<)(?:<(?:{IGNORED_HTML_PATTERN})|(<(?:{names_pattern})(?=[\s/>]){ATTRIBUTES_PATTERN}>)|<{TAG_NAME_PATTERN}{ATTRIBUTES_PATTERN})"
    return F.array_remove(F.regexp_extract_all(page, F.lit(pattern), 1), "")


def has_tag_name(tag: Column, name: str) -> Column:
    """Check whether a start tag has the given name (case-insensitive)."""
    return tag.rlike(rf"(?i)\A<{re.escape(name)}[\s/>]")


def has_attribute(tag: Column, name: str, value: str, prefix: bool = False) -> Column:
    """Check whether a start tag's decoded attribute equals ``value``, or starts with it if ``prefix`` is true."""
    alternatives = []
    for open_quote, terminator in (('"', '"'), ("'", "'"), ("", r"[\s>]")):
        value_pattern = "".join(
            _char_or_entity_pattern(char, plain=not re.match(terminator, char))
            for char in value
        )
        alternatives.append(open_quote + value_pattern + ("" if prefix else terminator))
    return tag.rlike(
        rf"{_attribute_prefix_pattern(name)}\s*+=\s*+(?:{'|'.join(alternatives)})"
    )


def extract_raw_attribute(tag: Column, name: str) -> Column:
    """Extract an attribute value from a start tag without decoding entities, or ``''`` if it is missing."""
    value_pattern = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    return F.regexp_extract(
        tag, rf"{_attribute_prefix_pattern(name)}\s*+=\s*+{value_pattern}", 1
    )


def attribute(tag: Column, name: str) -> Column:
    """Extract a decoded attribute value from a start tag: ``''`` if it is missing, null if the tag is null.

    Decoding needs Python's entity table, so only values that contain an ampersand are sent to the UDF.
    """
    raw_value = extract_raw_attribute(tag, name)
    escaped_value = F.when(raw_value.contains("&"), raw_value)
    return F.coalesce(F.arrow_udf(_unescape_batch, "string")(escaped_value), raw_value)
