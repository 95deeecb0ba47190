"""Tests for disk usage, memory usage and recomputation during file export and ingestion."""

import io
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from herdpool.functions.cells import NUMERIC_CELL, parse_xlsx_cell
from herdpool.storage.scratch import Workspace
from herdpool.template import ColumnType
from tests.support import make_df, physical_plan, collect_sorted


def test_partitioning_by_sheet_enables_partition_pruning(spark):
    cells_df = make_df(
        spark, "row_no int, sheet string", [(0, None), (1, "Milk"), (2, "BodyWeight")]
    )
    with Workspace(spark) as workspace:
        materialized_df = workspace.keep(cells_df, ["sheet"])
        assert collect_sorted(materialized_df) == collect_sorted(cells_df)
        assert "PartitionFilters: [isnotnull(sheet" in physical_plan(
            materialized_df.filter("sheet = 'Milk'")
        )


@pytest.mark.parametrize(
    ("kind", "large"), [(ColumnType.INTEGER, 2**40), (ColumnType.COUNT, None)]
)
def test_parses_integers_in_any_numeric_notation(spark, kind, large):
    expected = {
        "12": 12,
        "-007": -7,
        "12.0": 12,
        "1E3": 1000,
        "1.5": None,
        "": None,
        "9" * 19: None,
        str(2**40): large,
    }
    parsed_col = parse_xlsx_cell(kind, col("text"), lit(NUMERIC_CELL), lit(False))
    assert (
        dict(
            collect_sorted(
                make_df(spark, "text string", zip(expected)).select("text", parsed_col)
            )
        )
        == expected
    )
