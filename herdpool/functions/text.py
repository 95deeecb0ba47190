"""Clean and normalise manually entered text and column names."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    flatten,
    length,
    lit,
    lower,
    overlay,
    regexp_replace,
    replace,
    sequence,
    transform,
    trim,
    url_decode,
    when,
    xxhash64,
)

_NON_ALPHANUMERIC_PATTERN = "[^a-z0-9]"


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    trimmed = trim(text)
    return when(trimmed != "", trimmed)


def folded(text: Column | str) -> Column:
    """Trim and lowercase a manually entered label for comparison. Blank values become null."""
    return lower(trim_to_null(text))


def percent_decode(uri: Column) -> Column:
    """Decode a percent-encoded URI. Unlike query string decoding, this preserves plus signs."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def normalize_header(text: Column | str) -> Column:
    """Normalise a header cell to a column name: ``Weight (kg)`` becomes ``weightkg``."""
    return regexp_replace(lower(text), _NON_ALPHANUMERIC_PATTERN, "")


def normalise_name(name: str) -> str:
    """Normalise a Python string, as :func:`normalize_header` does for columns."""
    return re.sub(_NON_ALPHANUMERIC_PATTERN, "", name.lower())


def deletion_keys(text: Column, max_edits: int) -> Column:
    """Hash every variant of ``text`` with up to ``max_edits`` characters deleted. ``max_edits`` must be at least 1.

    Two strings within that edit distance always share a key, so fuzzy matches can be found with an equi-join.
    """

    def single_deletions(word: Column, map_fn=lambda variant: variant) -> Column:
        positions = sequence(lit(1), length(word) + 1)
        return transform(
            positions, lambda position: map_fn(overlay(word, lit(""), position, 1))
        )

    variants = array(text)
    for _ in range(max_edits - 1):
        variants = array_distinct(
            flatten(transform(variants, lambda word: single_deletions(word)))
        )
    return array_distinct(
        flatten(transform(variants, lambda word: single_deletions(word, xxhash64)))
    )
