from datetime import date, datetime

import pytest
from pyspark.sql.functions import arrays_overlap, col, lit

from herdpool.functions import cells, names, times
from herdpool.functions.json import is_json, parse_json_objects
from herdpool.functions.text import deletion_keys
from herdpool.template import ColumnType
from tests.support import utc_timestamp, make_df


def evaluate(spark, data_type, values, expression):
    input_df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return input_df.select(expression(col("x"))).toArrow().column(0).to_pylist()


def test_utc_fields_ignore_session_time_zone_across_dst_transitions(spark):
    iso_strings = [
        "2024-11-03 05:30:00.000001",
        "2024-11-03 06:30",
        "2024-03-10 02:30",
        "1969-12-31 23:59:59.999999",
    ]
    timestamps = [utc_timestamp(text) for text in iso_strings]
    expected = [datetime.fromisoformat(text) for text in iso_strings]
    assert evaluate(spark, "timestamp", [*timestamps, None], times.utc_clock) == [
        *expected,
        None,
    ]
    assert evaluate(spark, "timestamp", timestamps, times.utc_date) == [
        dt.date() for dt in expected
    ]
    assert evaluate(spark, "timestamp", timestamps, times.utc_hour) == [5, 6, 2, 23]


def test_is_json_accepts_only_well_formed_documents(spark):
    valid = ["{}", ' {"a": [1]}\r', "7", "null", '"text"', '{"a": 1, "a": 2}']
    # Synthetic malformed documents.
    invalid = [
        None,
        "",
        " ",
        '{"a": [1]',
        "{} x",
        "{}}",
        "{}]",
        "{},{}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        "[1,]",
    ]
    assert evaluate(spark, "string", valid + invalid, is_json) == [True] * len(
        valid
    ) + [False] * len(invalid)


def test_json_lines_are_validated_independently(spark):
    # Synthetic malformed lines that would be valid if they were simply joined.
    invalid = [
        ["[1", "2]"],
        ["[1", "2]", "1,2,3"],
        ['{"a": 1', '"b": 2}'],
        ['"x', 'y"'],
    ]
    valid = [[], ['{"a": 1}', "7", '[{"a": 2}]', '{"a": [3]}', ' {"a": 4}']]
    parsed = evaluate(
        spark,
        "array<string>",
        invalid + valid,
        lambda lines: parse_json_objects(lines, "a int")["a"],
    )
    assert parsed == [None] * len(invalid) + [[], [1, None, 4]]


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (
            ColumnType.ID,
            {
                " 007 ": 7,
                "9" * 18: 10**18 - 1,
                "9" * 19: None,
                "-1": None,
                "1.0": None,
                "1\n": None,
                "١": None,
            },
        ),
        (
            ColumnType.NUMBER,
            {
                "-0.50": -0.5,
                "3": 3.0,
                "3,5": None,
                "1e3": None,
                ".5": None,
                "5.": None,
                "5 kg": None,
            },
        ),
        (
            ColumnType.DATE,
            {
                "2024-02-29": date(2024, 2, 29),
                "2023-02-29": None,
                "2024-2-9": None,
                "0000-01-01": None,
            },
        ),
        (ColumnType.TEXT, {" a b ": "a b", "  ": None, "\xa0": "\xa0", None: None}),
    ],
)
def test_parses_text_cells(spark, kind, expected):
    assert evaluate(
        spark, "string", expected, lambda x: cells.parse_text_cell(kind, x)
    ) == list(expected.values())


def test_serial_to_date_handles_excel_1900_leap_year_bug(spark):
    expected = {
        -0.5: None,
        0.0: None,
        1.0: date(1900, 1, 1),
        59.9: date(1900, 2, 28),
        60.0: None,
        61.0: date(1900, 3, 1),
        2958465.0: date(9999, 12, 31),
        2958466.0: None,
        1e300: None,
    }
    assert evaluate(
        spark, "double", expected, lambda x: cells.serial_to_date(x, lit(False))
    ) == list(expected.values())
    assert evaluate(
        spark, "double", [0.0], lambda x: cells.serial_to_date(x, lit(True))
    ) == [date(1904, 1, 1)]


@pytest.mark.parametrize(
    ("ascii_only", "stem"), [(False, "s__é_CH₄_牛_.a-b"), (True, "s____CH____.a-b")]
)
def test_export_stems_match_in_spark_and_python(spark, ascii_only, stem):
    name = "é CH₄/牛😀.a-b"
    assert names.export_stem_str("s", name, ascii_only=ascii_only) == stem
    assert evaluate(
        spark,
        "string",
        [name],
        lambda x: names.export_stem(lit("s"), x, ascii_only=ascii_only),
    ) == [stem]


def test_workbook_numbers_are_zero_padded_without_truncation(spark):
    actual = evaluate(
        spark,
        "bigint",
        [7, 12345, -1],
        lambda x: names.build_workbook_name(x, lit("A_b"), lit(2)),
    )
    assert actual == ["007_A_b_2.xlsx", "12345_A_b_2.xlsx", None]


def test_words_within_the_edit_distance_share_a_deletion_key(spark):
    words = ["höhe🐄", "hohe", "xhöhe🐄x", "öhh🐄", "other"]
    target_keys = deletion_keys(lit("höhe🐄"), 2)
    has_shared_key = evaluate(
        spark,
        "string",
        words,
        lambda x: arrays_overlap(deletion_keys(x, 2), target_keys),
    )
    assert has_shared_key == [True, True, True, True, False]
