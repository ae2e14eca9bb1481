"""Extract brand names from descriptions for price lists without a brand column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerprep.functions.text import ColumnOrName, as_text, column, fold

FIRST_TOKEN = "first_token"
HYPHEN = "hyphen"


def starts_with_hebrew(text: ColumnOrName) -> Column:
    """Check whether the first non-whitespace character is a Hebrew letter."""
    return column(text).rlike(r"(?U)^\s*+[\x{05D0}-\x{05EA}]")


def brand_key(brand: ColumnOrName) -> Column:
    """Return the normalized join key for a brand."""
    return fold(as_text(brand))


def brand_from_first_token(description: ColumnOrName) -> Column:
    """Return the first word of the description, lowercased."""
    return brand_key(_first_word(description))


def brand_from_hyphen(description: ColumnOrName) -> Column:
    """Return the lowercased text before the first hyphen, or after the last for right-to-left (Hebrew) text."""
    return brand_key(_hyphen_part(description))


def extract_brand(description: ColumnOrName, rule: ColumnOrName) -> Column:
    """Extract the brand without normalizing it. Any rule other than ``HYPHEN`` uses the first word."""
    return F.when(column(rule) == HYPHEN, _hyphen_part(description)).otherwise(
        _first_word(description)
    )


def _first_word(text: ColumnOrName) -> Column:
    return F.regexp_extract(text, r"(?U)\S+", 0)


def _hyphen_part(text: ColumnOrName) -> Column:
    first = F.substring_index(text, "-", 1)
    last = F.substring_index(text, "-", -1)
    return F.when(starts_with_hebrew(text), last).otherwise(first)
