"""Parse spreadsheet cells into typed values. Blank cells and cells that do not match the column type become null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    rint,
    timestamp_micros,
    trim,
    unix_date,
    when,
)

from herdpool.functions.text import trim_to_null
from herdpool.functions.times import MICROS_PER_DAY, micros_to_ntz, ntz_to_micros
from herdpool.template import ColumnType

# XLSX cell type codes.
TEXT_CELL = "s"
NUMERIC_CELL = "n"
ERROR_CELL = "e"

# XLSX format limits.
MAX_SHEET_ROWS = 1_048_576
MAX_SHEET_COLUMNS = 16_384
MAX_CELL_CHARACTERS = 32_767

# Serial numbers of the Unix epoch (1970-01-01) in the two XLSX date systems.
EPOCH_SERIAL_1900 = 25569
EPOCH_SERIAL_1904 = 24107

# The 1900 date system includes the nonexistent leap day 1900-02-29.
_FALSE_LEAP_DAY_SERIAL = 60
_MAX_EPOCH_DAY = 2932896

_TEXT_FORMATS = {
    ColumnType.ID: (r"\A[0-9]{1,18}\z", "bigint"),
    ColumnType.DATE: (r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "date"),
    ColumnType.NUMBER: (r"\A-?[0-9]+(\.[0-9]+)?\z", "double"),
    ColumnType.INTEGER: (r"\A-?[0-9]+\z", "bigint"),
    ColumnType.COUNT: (r"\A-?[0-9]+\z", "int"),
    ColumnType.BOOLEAN: (r"\A(?i:true|false)\z", "boolean"),
    ColumnType.CLOCK_TIME: (
        r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?\z",
        "timestamp_ntz",
    ),
}


def parse_text_cell(column_type: ColumnType, text: Column) -> Column:
    """Parse a text cell as the given column type."""
    if column_type == ColumnType.TEXT:
        return trim_to_null(text)
    if column_type == ColumnType.UTC_TIME:
        return _ntz_to_utc(parse_text_cell(ColumnType.CLOCK_TIME, text))
    pattern, data_type = _TEXT_FORMATS[column_type]
    trimmed = trim(text)
    return when(trimmed.rlike(pattern), trimmed.try_cast(data_type))


def parse_xlsx_cell(
    column_type: ColumnType, text: Column, cell_type: Column, date1904: Column
) -> Column:
    """Parse a text or numeric XLSX cell as the given column type. Error cells become null."""
    numeric_case = when(
        cell_type == NUMERIC_CELL, _parse_numeric_cell(column_type, text, date1904)
    )
    return numeric_case.when(cell_type == TEXT_CELL, parse_text_cell(column_type, text))


def serial_to_date(serial: Column, date1904: Column) -> Column:
    """Convert an Excel serial number to a date, dropping the time of day. Invalid serials become null."""
    days = when(serial >= 0, serial.try_cast("int"))
    epoch_day = (
        when(date1904, days - EPOCH_SERIAL_1904)
        .when(days > _FALSE_LEAP_DAY_SERIAL, days - EPOCH_SERIAL_1900)
        .when(
            days.between(1, _FALSE_LEAP_DAY_SERIAL - 1), days - (EPOCH_SERIAL_1900 - 1)
        )
    )
    return when(epoch_day <= _MAX_EPOCH_DAY, date_from_unix_date(epoch_day))


def _parse_numeric_cell(
    column_type: ColumnType, text: Column, date1904: Column
) -> Column:
    if column_type == ColumnType.ID:
        decimal = text.try_cast("decimal(38,18)")
        return coalesce(
            parse_text_cell(column_type, text),
            when((decimal >= 0) & (decimal % 1 == 0), decimal.try_cast("bigint")),
        )
    if column_type in (ColumnType.INTEGER, ColumnType.COUNT):
        # Decimal casts are slow, and only needed for formats such as 12.0 or 1E3.
        decimal, (int_pattern, data_type) = (
            text.try_cast("decimal(38,18)"),
            _TEXT_FORMATS[column_type],
        )
        return when(text.rlike(int_pattern), text.try_cast(data_type)).when(
            decimal % 1 == 0, decimal.try_cast(data_type)
        )
    if column_type == ColumnType.BOOLEAN:
        return when(text.isin("0", "1"), text == "1")
    if column_type in (ColumnType.UTC_TIME, ColumnType.CLOCK_TIME):
        serial = text.try_cast("double")
        midnight_micros = (
            unix_date(serial_to_date(serial, date1904)).cast("bigint") * MICROS_PER_DAY
        )
        micros = midnight_micros + rint(serial % 1 * MICROS_PER_DAY).try_cast("bigint")
        return (
            timestamp_micros(micros)
            if column_type == ColumnType.UTC_TIME
            else micros_to_ntz(micros)
        )
    if column_type == ColumnType.DATE:
        return serial_to_date(text.try_cast("double"), date1904)
    return (
        text.try_cast("double")
        if column_type == ColumnType.NUMBER
        else trim_to_null(text)
    )


def _ntz_to_utc(timestamp_ntz: Column) -> Column:
    return timestamp_micros(ntz_to_micros(timestamp_ntz))
