"""String cleaning for labels, codes, addresses and phone numbers."""

import functools
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefixes that precede field values in the source documents.
BRANCH_CAPTION = "Branch_Code:"
ADDRESS_CAPTION = "ที่อยู่: "
PHONE_CAPTION = "โทรศัพท์:"

ITEM_LABEL_END_PATTERN = r"\)_ \[-?[0-9]{1,19}\]"


def remove_substrings(text: Column, *substrings: str) -> Column:
    """Remove all occurrences of each substring, in the order given."""
    for substring in substrings:
        text = F.replace(text, F.lit(substring))
    return text


def strip_space(text: Column) -> Column:
    """Trim all Unicode whitespace; ``trim`` would leave tabs, line breaks and non-breaking spaces."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


@functools.cache
def _non_ascii_digits() -> str:
    return "".join(filter(str.isdecimal, map(chr, range(128, sys.maxunicode + 1))))


def ascii_digits(text: Column) -> Column:
    """Normalize Unicode decimal digits, such as Thai numerals, to ASCII 0-9."""
    digits = _non_ascii_digits()
    return F.translate(text, digits, "".join(str(int(digit)) for digit in digits))


def format_item_label(description: Column, sku: Column, quantity: Column) -> Column:
    """Format a basket item as ``<description> (<sku>)_ [<quantity>]``, truncating the quantity toward zero."""
    return F.concat(
        description,
        F.lit(" ("),
        sku,
        F.lit(")_ ["),
        quantity.cast("long").cast("string"),
        F.lit("]"),
    )


def clean_branch(label: Column) -> Column:
    """Extract the branch code from a merged header label, preserving leading zeros."""
    return remove_substrings(label, BRANCH_CAPTION, " ")


def header_unit(header: Column) -> Column:
    """Extract the first parenthesized text without dots, or null if there is none: ``Sales (Qty.)`` gives ``Qty``."""
    return F.get(
        F.regexp_extract_all(
            remove_substrings(header, "."), F.lit(r"\(([^)\n]*)\)"), 1
        ),
        0,
    )


def clean_address(label: Column) -> Column:
    """Extract the address from a map page's address label."""
    return strip_space(remove_substrings(label, ADDRESS_CAPTION))


def clean_phone(label: Column) -> Column:
    """Extract the phone number from a map page's phone label, removing spaces."""
    return strip_space(remove_substrings(label, PHONE_CAPTION, " "))


def postcode(address: Column) -> Column:
    """Return the last word of the address if it is five Unicode digits, otherwise ``''``."""
    return F.regexp_extract(F.substring_index(address, " ", -1), r"\A\p{Nd}{5}\z", 0)


def words(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric words, keeping combining marks such as Thai vowels in their word."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def prevent_pushdown(text: Column) -> Column:
    """Wrap a string column in a no-op expression that data sources cannot evaluate, preventing predicate pushdown.

    A database may ignore case, accents or trailing spaces in string comparisons, or reject comparisons on long text.
    """
    return F.concat(text, F.lit(""))
