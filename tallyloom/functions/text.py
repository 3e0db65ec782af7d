"""Row-level text cleaning, tokenization and HTML text extraction.

Regexes run in the JVM. Python UDFs are used only for Unicode normalization and HTML entity decoding, and receive
only the values that need them.
"""

import html
import re
import unicodedata
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    concat_ws,
    greatest,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    trim,
    when,
    zip_with,
)

from tallyloom.functions import ColumnOrName, as_column
from tallyloom.functions.batches import per_row

ASCII_WHITESPACE = " \t\n\r\f\v"
HTML_TAG_PATTERN = r"<[A-Za-z/!][^>]*>"
HTML_COMMENT_PATTERN = r"<!--.*?-->"


def html_element_pattern(tag: str) -> str:
    """Build a regex that matches an HTML element and its content."""
    return rf"<{tag}(?=[\s/>]).*?</{tag}\s*>"


def _to_ascii(text: str) -> str:
    return unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode()


def _unescape(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Numeric entities with thousands of digits exceed Python's integer string conversion limit.
        return html.unescape(re.sub(r"&#[0-9]{100,};?", "\ufffd", text))


def _apply_udf_where_matches(
    pattern: str, func: Callable[[str], str], text: ColumnOrName
) -> Column:
    """Apply `func` to values matching `pattern`. Other values stay in the JVM and the UDF receives null instead."""
    text = as_column(text)
    return coalesce(per_row(func, "string", when(text.rlike(pattern), text)), text)


def fold_accents(text: ColumnOrName) -> Column:
    """Normalize to NFKD and drop non-ASCII characters, so `Café` becomes `Cafe`."""
    return _apply_udf_where_matches(r"[^\x00-\x7F]", _to_ascii, text)


def decode_entities(text: ColumnOrName) -> Column:
    """Decode HTML entities once."""
    return _apply_udf_where_matches("&", _unescape, text)


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse runs of ASCII whitespace and non-breaking spaces to a single space, then trim."""
    return trim(regexp_replace(text, r"[\s\u00a0]+", " "))


def html_to_text(markup: ColumnOrName) -> Column:
    """Extract visible text from HTML. Entities are decoded after tags are stripped, preserving escaped markup."""
    strip_pattern = "|".join(
        [
            HTML_COMMENT_PATTERN,
            html_element_pattern("script"),
            html_element_pattern("style"),
            HTML_TAG_PATTERN,
        ]
    )
    return normalize_whitespace(
        decode_entities(regexp_replace(markup, f"(?is){strip_pattern}", " "))
    )


def tokenize(text: ColumnOrName, pattern: str = r"\w+|[^\w\s]") -> Column:
    """Return all matches of `pattern` in order. The default matches words and single punctuation marks."""
    return regexp_extract_all(text, lit(pattern), 0)


def count_words(text: ColumnOrName) -> Column:
    """Count the space-delimited words in a string."""
    return array_size(array_remove(split(text, " "), ""))


def bigrams(tokens: ColumnOrName) -> Column:
    """Return each pair of adjacent tokens, joined by a space."""
    num_bigrams = greatest(array_size(tokens) - 1, lit(0))
    left_tokens = F.slice(tokens, 1, num_bigrams)
    right_tokens = F.slice(tokens, 2, num_bigrams)
    return zip_with(
        left_tokens, right_tokens, lambda left, right: concat_ws(" ", left, right)
    )
