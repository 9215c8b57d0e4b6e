"""Length and tokenization expressions for review text."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, array_size, length, lower, split

# Word delimiters: the characters for which Python's str.isspace() is true.
WHITESPACE_PATTERN = r"[\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\p{Z}]"

# Token delimiters: any character except ASCII letters, digits and the underscore.
TOKEN_SEPARATOR = r"\W"


def char_count(text: Column | str) -> Column:
    """Count Unicode code points, including whitespace."""
    return length(text)


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words, returning 0 for blank text and null for null input."""
    return array_size(_split_non_empty(text, WHITESPACE_PATTERN))


def tokens(text: Column | str, separator: str = TOKEN_SEPARATOR) -> Column:
    """Split ``text`` into non-empty lowercase tokens, preserving order and duplicates."""
    return _split_non_empty(lower(text), separator)


def remove_words(words: Column | str, stop_words: Collection[str]) -> Column:
    """Remove ``stop_words`` from ``words``. Unlike ``array_except``, this preserves duplicates."""
    return F.filter(words, lambda word: ~word.isin(*stop_words))


def _split_non_empty(text: Column | str, separator: str) -> Column:
    return array_remove(split(text, separator), "")
