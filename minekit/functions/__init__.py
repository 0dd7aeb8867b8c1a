"""Column expressions shared by the jobs."""

from minekit.functions.text import TOKEN_PATTERN, tokenize, distinct_sorted_tokens

__all__ = [
    "TOKEN_PATTERN",
    "tokenize",
    "distinct_sorted_tokens",
]
