"""Named queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that also write tables, files or models take an ``output`` folder. If it is omitted, they write to a new
folder under ``spark.checkpoint.dir``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from herdpool.queries import analysis, curation, sharing, submissions


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (submissions, curation, sharing, analysis)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
