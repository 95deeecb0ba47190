"""File naming helpers for study workbooks and shared table exports."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    format_string,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    when,
)

# <global study number>_<lab>_<per-lab study number>, with an optional file extension.
_WORKBOOK_NAME_PATTERN = r"\A([0-9]{1,18})_(.+)_([0-9]{1,9})(?:\.xlsx)?\z"

_STEM_SEPARATOR = "__"


def parse_workbook_name(file_name: Column | str) -> dict[str, Column]:
    """Extract ``study_seq``, ``lab`` and ``study_no`` from a name like ``007_Lab_2.xlsx``; all null if malformed."""

    def extract_group(group: int) -> Column:
        return nullif(regexp_extract(file_name, _WORKBOOK_NAME_PATTERN, group), lit(""))

    return {
        "study_seq": extract_group(1).cast("bigint"),
        "lab": extract_group(2),
        "study_no": extract_group(3).cast("int"),
    }


def build_workbook_name(study_seq: Column, lab: Column, study_no: Column) -> Column:
    """Build a study's workbook file name, or null if its roster fields do not form a valid name."""
    is_valid = (study_seq >= 0) & (study_no >= 0) & (lab != "") & ~lab.contains("/")
    return when(is_valid, format_string("%03d_%s_%d.xlsx", study_seq, lab, study_no))


def export_stem(*parts: Column | str, ascii_only: bool = False) -> Column:
    """Join share, schema and table names into a file stem, replacing each unsafe character with an underscore."""
    unsafe_pattern = "[^A-Za-z0-9._-]" if ascii_only else r"[^\p{L}\p{N}._-]"
    return regexp_replace(concat_ws(_STEM_SEPARATOR, *parts), unsafe_pattern, "_")


def export_stem_str(*parts: str, ascii_only: bool = False) -> str:
    """Build a file stem from Python strings, as :func:`export_stem` does for columns."""
    return re.sub(
        r"[^\w.-]",
        "_",
        _STEM_SEPARATOR.join(parts),
        flags=re.ASCII if ascii_only else 0,
    )
