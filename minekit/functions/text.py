"""The corpus tokenizer as a Spark expression.

A token is a maximal run of ASCII letters a-z, optionally joined by one straight
apostrophe to another run, taken from the Unicode lower-cased text. Everything
else separates tokens: digits, accented letters, curly apostrophes, dashes.
Null text is treated as an empty line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token pattern applied to lower-cased text.
TOKEN_PATTERN = "[a-z]+(?:'[a-z]+)?"


def tokenize(text: Column | str) -> Column:
    """Ordered tokens of ``text``, repeats kept; an empty array for null or token-free text."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(F.coalesce(col, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def distinct_sorted_tokens(tokens: Column | str) -> Column:
    """The set of tokens of a line as an ascending (byte order) array."""
    col = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.array_sort(F.array_distinct(col))
