"""Expressions that control query planning and code generation without changing the result."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import array, exists, explode, from_json, lit, when


def typed_literal(value: object, schema: str) -> Column:
    """Create a literal of any nested type. The optimizer constant-folds it at planning time."""
    return from_json(lit(json.dumps(value)), schema)


def prevent_inlining(value: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into downstream filters."""
    return explode(array(value))


def disable_whole_stage_codegen(value: Column) -> Column:
    """Disable whole-stage code generation for a very large projection or filter that contains ``value``.

    Whole-stage codegen would emit a single method too large to JIT-compile, which makes rendering a wide row
    three times as slow. An operator that contains a lambda is split into many small methods instead.
    """
    return when(exists(lit([True]), lambda x: x), value)
