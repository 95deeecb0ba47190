"""Strict JSON parsing.

``from_json`` returns partial results for truncated documents and ignores trailing content. To detect both, inputs
are parsed as a JSON array with a sentinel after each one. The sentinels keep their positions only if all are valid.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_repeat,
    coalesce,
    concat,
    from_json,
    lit,
    size,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end of document"


def all_valid_json(texts: Column) -> Column:
    """Check whether every string in an array is exactly one JSON value. Null elements are invalid."""
    with_sentinels = array_join(array_append(texts, "0]"), f',"{_END_SENTINEL}",', "")
    elements = from_json(
        concat(lit("["), with_sentinels), "array<string>", _STRICT_JSON_OPTIONS
    )
    sentinels = F.filter(elements, lambda _, index: index % 2 == 1)
    return sentinels.eqNullSafe(array_repeat(lit(_END_SENTINEL), size(texts)))


def is_json(text: Column) -> Column:
    """Check whether the string is exactly one JSON value. Returns false for null."""
    return all_valid_json(array(text))


def is_object(text: Column) -> Column:
    """Check whether a JSON string, assumed to be valid, is an object."""
    return text.rlike(r"\A\s*\{")


def parse_json_strict(text: Column, schema: str) -> Column:
    """Parse JSON into a struct, or null if invalid. Non-object values produce a struct with null fields."""
    return when(
        is_json(text), coalesce(from_json(text, schema), from_json(lit("{}"), schema))
    )


def parse_json_objects(texts: Column, schema: str) -> Column:
    """Parse an array's JSON objects into structs with a single parser. Returns null if any element is invalid JSON."""
    document = concat(
        lit('{"objects":['), array_join(F.filter(texts, is_object), ","), lit("]}")
    )
    return when(
        all_valid_json(texts),
        from_json(document, f"objects array<struct<{schema}>>")["objects"],
    )
