"""Data quality rules and the per-study report of rule violations."""

import operator
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)

from herdpool.functions.ranges import in_range
from herdpool.functions.text import quoted
from herdpool.operators.columns import union_parts
from herdpool.operators.measurements import count_distinct_rows
from herdpool.operators.skew import semi_join, lookup_join
from herdpool.template import UPPER_LIMITS

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Rule(ABC):
    """A named data quality check on columns of one table, always evaluated within a study."""

    name: str
    table: str
    columns: tuple[str, ...]

    def applies(self) -> Column:
        """Check whether the rule applies to a row. By default, all of the rule's columns must be non-null."""
        return _all_not_null(self.columns)

    def prepared(
        self, rows: DataFrame, study_rows: DataFrame, tables: Tables, row_key: str
    ) -> DataFrame:
        """Add any helper columns that :meth:`broken` needs to ``rows``.

        They are derived from ``study_rows`` (the table filtered to the selected studies) or from other tables.
        """
        return rows

    @abstractmethod
    def broken(self) -> Column:
        """Check whether an applicable row violates the rule."""

    @abstractmethod
    def in_words(self) -> str:
        """Return a human-readable description of the rule for contributors."""

    def _marked(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        return lookup_join(
            rows, keys.withColumn(f"_{self.name}", lit(True)), keys.columns
        )

    def _is_marked(self) -> Column:
        return col(quoted(f"_{self.name}")).isNotNull()


@dataclass(frozen=True)
class Required(Rule):
    """All of the columns must be non-null in every row."""

    def applies(self) -> Column:
        return lit(True)

    def broken(self) -> Column:
        return ~_all_not_null(self.columns)

    def in_words(self) -> str:
        return f"{', '.join(self.columns)} must be filled in."


@dataclass(frozen=True)
class InRange(Rule):
    """Values must be greater than 0 and at most ``upper``."""

    upper: float

    def broken(self) -> Column:
        return ~_all(in_range(col(name), self.upper) for name in self.columns)

    def in_words(self) -> str:
        return f"{', '.join(self.columns)} must be above 0 and at most {self.upper}."


@dataclass(frozen=True)
class OneOf(Rule):
    """Values must exactly match one of ``allowed``."""

    allowed: tuple

    def broken(self) -> Column:
        return ~_all(col(name).isin(*self.allowed) for name in self.columns)

    def in_words(self) -> str:
        return f"{', '.join(self.columns)} must be exactly {' or '.join(map(str, self.allowed))}."


@dataclass(frozen=True)
class Unique(Rule):
    """The combination of values must be unique within a study.

    All rows that share a combination fail. Duplicates with the same row key count as a single row.
    """

    def prepared(
        self, rows: DataFrame, study_rows: DataFrame, tables: Tables, row_key: str
    ) -> DataFrame:
        keys = study_rows.groupBy("study_seq", *self.columns).agg(
            (F.min(row_key) < F.max(row_key)).alias("shared")
        )
        return self._marked(rows, keys.filter("shared").drop("shared"))

    def broken(self) -> Column:
        return self._is_marked()

    def in_words(self) -> str:
        return f"No two rows may have the same {', '.join(self.columns)}."


@dataclass(frozen=True)
class ListedIn(Rule):
    """Referential integrity check: values must exist in the ``parent`` table for the same study."""

    parent: str

    def prepared(
        self, rows: DataFrame, study_rows: DataFrame, tables: Tables, row_key: str
    ) -> DataFrame:
        return self._marked(
            rows, tables[self.parent].select("study_seq", *self.columns).distinct()
        )

    def broken(self) -> Column:
        return ~self._is_marked()

    def in_words(self) -> str:
        return f"{', '.join(self.columns)} must be listed in {self.parent}."


# Rules that a study's gas measurements must pass before the study is shared.
RELEASE_RULES = (
    Required("gas_required", "gas_measurements", ("animal_id", "measured_at", "ch4")),
    ListedIn("gas_animal_known", "gas_measurements", ("animal_id",), parent="animals"),
    InRange("ch4_range", "gas_measurements", ("ch4",), UPPER_LIMITS["ch4"]),
)

STANDARD_RULES = (
    *RELEASE_RULES,
    Unique("gas_unique", "gas_measurements", ("sheet", "animal_id", "measured_at")),
    InRange("intake_range", "intake_records", ("dmi_kg",), UPPER_LIMITS["dmi_kg"]),
    InRange("milk_range", "production_records", ("milk_kg",), UPPER_LIMITS["milk_kg"]),
    InRange(
        "weight_range", "production_records", ("weight_kg",), UPPER_LIMITS["weight_kg"]
    ),
    OneOf("sex_allowed", "animals", ("sex",), allowed=("F", "M")),
)


def failing_rows(
    tables: Tables,
    rules: Sequence[Rule],
    studies: DataFrame,
    row_key: str = "row_id",
    shown: Sequence[str] = (),
) -> DataFrame:
    """Return one row per input row and violated rule, with the checked values as JSON in ``entered``.

    Each table is first filtered to ``studies``, then all its rules are evaluated in a single pass.
    ``shown`` lists extra columns to include in the output.
    """
    if len({rule.name for rule in rules}) < len(rules):
        raise ValueError("Every quality rule needs a name of its own.")

    def find_table_failures(table_name: str) -> DataFrame:
        table_rules = [rule for rule in rules if rule.table == table_name]
        rows = study_rows = semi_join(tables[table_name], studies, ["study_seq"])
        for rule in table_rules:
            rows = rule.prepared(rows, study_rows, tables, row_key)
        violations = rows.filter(
            reduce(operator.or_, map(_violates_rule, table_rules))
        ).withColumn(
            "_finding",
            explode(
                array(
                    *(
                        when(_violates_rule(rule), _violation_struct(rule))
                        for rule in table_rules
                    )
                )
            ),
        )
        return violations.filter(isnotnull("_finding")).select(
            "study_seq",
            "_finding.rule_name",
            lit(table_name).alias("table_name"),
            row_key,
            "_finding.entered",
            *shown,
        )

    return union_parts(
        map(find_table_failures, dict.fromkeys(rule.table for rule in rules))
    ).distinct()


def build_quality_report(
    tables: Tables,
    rules: Sequence[Rule],
    studies: DataFrame,
    failures: DataFrame,
    row_key: str = "row_id",
) -> DataFrame:
    """Report ``n_checked`` and ``n_failed`` for each study and rule, including zero counts.

    ``failures`` is the output of :func:`failing_rows`.
    """

    def count_checked_rows(table_name: str) -> DataFrame:
        rules_by_alias = {
            f"rule_{i}": rule
            for i, rule in enumerate(rules)
            if rule.table == table_name
        }
        rows = tables[table_name].withColumn("row_id", col(row_key))
        counts = count_distinct_rows(
            rows,
            ["study_seq"],
            {alias: rule.applies() for alias, rule in rules_by_alias.items()},
        )
        rule_counts = array(
            *(
                struct(lit(rule.name), col(alias).alias("n"))
                for alias, rule in rules_by_alias.items()
            )
        )
        return counts.select(
            "study_seq", inline(rule_counts).alias("rule_name", "n_checked")
        )

    join_keys = ["study_seq", "rule_name"]
    checked_counts = union_parts(
        map(count_checked_rows, dict.fromkeys(rule.table for rule in rules))
    )
    failed_counts = failures.groupBy(*join_keys).agg(count("*").alias("n_failed"))
    study_rule_pairs = studies.select(
        "study_seq", explode(lit([rule.name for rule in rules])).alias("rule_name")
    )
    return (
        study_rule_pairs.join(checked_counts, join_keys, "left")
        .join(failed_counts, join_keys, "left")
        .fillna(0)
    )


def _violates_rule(rule: Rule) -> Column:
    return rule.applies() & rule.broken()


def _violation_struct(rule: Rule) -> Column:
    values_json = to_json(
        struct(*rule.columns), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )
    return struct(lit(rule.name).alias("rule_name"), values_json.alias("entered"))


def _all(conditions) -> Column:
    return reduce(operator.and_, conditions)


def _all_not_null(columns: Sequence[str]) -> Column:
    return _all(col(name).isNotNull() for name in columns)
