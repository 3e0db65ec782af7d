"""Helpers for string columns containing codes, lists, URLs and JSON."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    concat,
    from_json,
    json_array_length,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    translate,
    trim,
    try_element_at,
    try_url_decode,
    when,
)

from tallyloom.functions import ColumnOrName, as_column

_URL_SCHEME_PATTERN = r"^[A-Za-z][A-Za-z0-9+.\-]*://"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def composite_key(columns: Sequence[ColumnOrName], separator: str = "|") -> Column:
    """Concatenate trimmed columns into a display key; return null if any column is null.

    Use the original columns as join keys: without a separator, `1` + `23` collides with `12` + `3`.
    """
    parts = [
        part
        for col in columns
        for part in (lit(separator), trim(as_column(col).cast("string")))
    ]
    return concat(*parts[1:])


def pad_code(code: ColumnOrName, width: int) -> Column:
    """Trim and zero-pad a code to restore leading zeros dropped by spreadsheets. Longer codes are not truncated."""
    code = trim(code)
    return when(length(code) < width, lpad(code, width, "0")).otherwise(code)


def recode(value: ColumnOrName, replacements: Mapping) -> Column:
    """Map values using `replacements`, leaving unmapped values unchanged."""
    value = as_column(value)
    return coalesce(
        *[when(value == old, new) for old, new in replacements.items()], value
    )


def parse_list(text: ColumnOrName, strip: str = " []'") -> Column:
    """Parse a string such as `['a', 'b']` or `1, 3` into an array, dropping empty items."""
    items = transform(split(text, ","), lambda item: btrim(item, lit(strip)))
    return array_remove(items, "")


def has_suffix(path: ColumnOrName, suffix: str) -> Column:
    """Return whether a path ends with `suffix`, ignoring ASCII case."""
    return as_column(path).rlike(rf"(?i)\Q{suffix}\E\z")


def base_name(path: ColumnOrName) -> Column:
    """Return the part of a path after the last slash."""
    return substring_index(path, "/", -1)


def url_authority(url: ColumnOrName) -> Column:
    """Extract a URL's authority: everything between the scheme and the path, including the port."""
    return regexp_extract(url, _URL_SCHEME_PATTERN + "([^/?#]*)", 1)


def url_host(url: ColumnOrName) -> Column:
    """Extract a URL's host, without user info or port. Unlike `parse_url`, this accepts unescaped spaces."""
    return regexp_replace(url_authority(url), r"^.*@|:[0-9]*\z", "")


def url_path(url: ColumnOrName) -> Column:
    """Extract a URL's path and percent-decode it once, preserving `+` and any `%` that does not start an escape."""
    path = regexp_extract(url, f"^(?:{_URL_SCHEME_PATTERN}[^/?#]*)?([^?#]*)", 1)
    escaped = regexp_replace(path, "%(?![0-9A-Fa-f]{2})", "%25")
    return try_url_decode(replace(escaped, lit("+"), lit("%2B")))


def title_from_url(url: ColumnOrName) -> Column:
    """Derive a title from a URL by removing the scheme and replacing slashes, hyphens and underscores with spaces."""
    return translate(regexp_replace(url, _URL_SCHEME_PATTERN, ""), "/-_", "   ")


def parse_json_object(text: ColumnOrName, schema: str) -> Column:
    """Parse a string containing exactly one JSON object into a struct; return null otherwise.

    `from_json` alone would return partial results for truncated input and ignore trailing characters.
    """
    text = as_column(text)
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
    return when(
        text.rlike(r"^\s*\{") & is_single_value,
        from_json(text, schema, _STRICT_JSON_OPTIONS),
    )


def map_get(map_col: ColumnOrName, key: str, default: str | None = None) -> Column:
    """Look up `key` in a map column, returning `default` if the value is missing or null."""
    return coalesce(try_element_at(map_col, lit(key)), lit(default))
