"""Text tokens shared by keyword search and sales search.

A token is a single Han character, or a run of other letters and digits, taken
from the lower-cased text. Null or empty text has no tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One Han character, or a run of non-Han letters and digits.
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"


def tokens(text: Column) -> Column:
    """Array of tokens of ``text`` in order, repeats kept; empty for null text."""
    found = F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)
    return F.coalesce(found, F.array().cast("array<string>"))


def query_tokens(query: str) -> Column:
    """Distinct tokens of a literal query string, as a constant column."""
    return F.array_distinct(tokens(F.lit(query)))


def shares_token(text: Column, query: str) -> Column:
    """True when ``text`` has at least one token in common with ``query``."""
    return F.arrays_overlap(F.array_distinct(tokens(text)), query_tokens(query)) == F.lit(True)
