"""Cross-row data quality checks on the pooled data, within a sheet or across sheets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lag,
    lit,
    max_by,
    posexplode,
    unix_date,
    when,
    zeroifnull,
)

from herdpool.functions.names import parse_workbook_name
from herdpool.functions.ranges import is_plausible
from herdpool.functions.text import folded, trim_to_null
from herdpool.functions.times import utc_date
from herdpool.operators.columns import union_parts
from herdpool.operators.measurements import (
    ANIMAL_KEY,
    count_distinct_rows,
    select_distinct_rows,
    get_latest_daily_weights,
)
from herdpool.operators.sheets import current_sheet
from herdpool.operators.skew import semi_join, lookup_join
from herdpool.template import NUTRIENT_SHEET, RECIPE_SHEETS

# Round sums and differences to this precision so that floating-point error cannot push them past a threshold.
_DECIMALS = 6


def find_orphan_records(
    animals: DataFrame, intake: DataFrame, production: DataFrame, gas: DataFrame
) -> DataFrame:
    """Find animals that were measured but are ``unlisted``, and listed animals that are ``unmeasured``."""
    tables = {
        "n_listed": animals,
        "n_intake": intake,
        "n_production": production,
        "n_gas": gas,
    }
    rows = union_parts(
        table.select("row_id", *ANIMAL_KEY, lit(source).alias("source"))
        for source, table in enumerate(tables.values())
    )
    n_measured = col("n_intake") + col("n_production") + col("n_gas")
    finding = when(col("n_listed") == 0, "unlisted").when(n_measured == 0, "unmeasured")
    source_filters = {
        name: col("source") == source for source, name in enumerate(tables)
    }
    return (
        count_distinct_rows(
            rows.filter(col("animal_id").isNotNull()), ANIMAL_KEY, source_filters
        )
        .select(
            *ANIMAL_KEY, finding.alias("finding"), "n_intake", "n_production", "n_gas"
        )
        .dropna(subset="finding")
    )


def find_animal_conflicts(
    animals: DataFrame, intake: DataFrame, production: DataFrame, gas: DataFrame
) -> DataFrame:
    """Return one row per animal and conflict: inconsistent records, or a birth date after the first measurement.

    Analyses use an animal's latest record, so a conflict can silently change the group its readings are assigned to.
    """
    dated_tables = [
        intake,
        production,
        gas.withColumn("record_date", utc_date("measured_at")),
    ]
    first_dates = (
        union_parts(table.select(*ANIMAL_KEY, "record_date") for table in dated_tables)
        .groupBy(*ANIMAL_KEY)
        .agg(F.min("record_date").alias("first_measured_on"))
    )
    attributes = {
        "sex": folded("sex"),
        "birth_date": col("birth_date"),
        "group": col("treatment_group"),
    }
    differences = (
        when(F.min(value) < F.max(value), f"{name}_differs")
        for name, value in attributes.items()
    )
    birth_date_finding = when(
        col("born") > col("first_measured_on"), "measured_before_birth"
    )
    return (
        animals.filter(col("animal_id").isNotNull())
        .groupBy(*ANIMAL_KEY)
        .agg(
            array(*differences).alias("differences"),
            max_by("birth_date", "row_id").alias("born"),
        )
        .join(first_dates, list(ANIMAL_KEY), "left")
        .select(
            *ANIMAL_KEY,
            explode(array_append("differences", birth_date_finding)).alias("finding"),
        )
        .dropna()
    )


def audit_diet_codes(periods: DataFrame, diets: DataFrame) -> DataFrame:
    """Check that each diet referenced in a study's design has a recipe and a nutrient composition."""
    keys = ["study_seq", "diet_code"]
    diet_flags = diets.groupBy(*keys).agg(
        bool_or(col("sheet").isin(*RECIPE_SHEETS)).alias("has_recipe"),
        bool_or(col("sheet") == NUTRIENT_SHEET).alias("has_nutrients"),
    )
    finding = (
        when(col("has_recipe").isNull(), "undescribed")
        .when(~col("has_recipe"), "no_recipe")
        .when(~col("has_nutrients"), "no_nutrients")
        .otherwise("ok")
    )
    period_counts = count_distinct_rows(
        periods.dropna(subset="diet_code"), keys, {"n_periods": None}
    )
    return period_counts.join(diet_flags, keys, "left").select(
        *keys, "n_periods", finding.alias("finding")
    )


def audit_lineage(pool: Mapping[str, DataFrame], studies: DataFrame) -> DataFrame:
    """Count rows per table, workbook and ingest run, and check that their lineage matches the study.

    ``n_repeats`` counts the extra copies of rows that were loaded more than once.
    """
    lineage_cols = ["study_seq", "sequence", "workbook_file", "ingest_run_id"]
    rows = union_parts(
        table.select(lit(name).alias("table_name"), *lineage_cols, "row_id")
        for name, table in pool.items()
    )
    keys = ["table_name", *lineage_cols]
    load_counts = count_distinct_rows(rows, keys, {"n_rows": None}, with_copies="count")
    parsed = parse_workbook_name("workbook_file")
    finding = (
        when(
            (col("sequence") != col("study_seq"))
            | (parsed["study_seq"] != col("study_seq")),
            "other_study",
        )
        .when(col("lab").isNull(), "not_on_roster")
        .when(
            (parsed["lab"] == col("lab")) & (parsed["study_no"] == col("study_no")),
            "ok",
        )
        .otherwise("name_mismatch")
    )
    return lookup_join(load_counts, studies, ["study_seq"]).select(
        *keys,
        "n_rows",
        (col("count") - col("n_rows")).alias("n_repeats"),
        finding.alias("finding"),
    )


def audit_data_files(sheet_rows: DataFrame, gas: DataFrame) -> DataFrame:
    """Reconcile the device files listed by a study with the source files of its measurements."""
    keys = ["study_seq", "file_name"]
    listed = (
        current_sheet(sheet_rows, "GreenFeedDataFileReference")
        .groupBy(*keys)
        .agg(count("*").alias("n_listed"))
    )
    used = count_distinct_rows(
        gas.withColumn("file_name", trim_to_null("source_file")),
        keys,
        {"n_measurements": None},
    )
    finding = (
        when(col("n_measurements") == 0, "unused")
        .when(col("n_listed") == 0, "unlisted")
        .otherwise("matched")
    )
    return (
        listed.dropna()
        .join(used.dropna(), keys, "full")
        .fillna(0)
        .withColumn("finding", finding)
    )


def period_conflicts(periods: DataFrame) -> DataFrame:
    """For each treatment period, count the overlapping periods in its group and the gap in days before it.

    The overlap count is the number of other periods that start by its end, minus those that end before its start.
    Both come from running totals over the group's start and end dates, which avoids a pairwise self-join.
    """
    keys = ["study_seq", "treatment_group"]
    start, end = col("start"), col("end")
    open_end_sentinel = 2**40
    intervals = select_distinct_rows(
        periods,
        *keys,
        unix_date("period_start").cast("bigint").alias("start"),
        coalesce(unix_date("period_end"), lit(open_end_sentinel)).alias("end"),
    ).withColumn(
        "usable", col("treatment_group").isNotNull() & (start <= end).eqNullSafe(True)
    )

    is_start = col("edge") == 0
    by_day = Window.partitionBy(*keys).orderBy("day")
    preceding_days = by_day.rowsBetween(Window.unboundedPreceding, -1)
    daily_events = (
        intervals.filter("usable")
        .select(*keys, "end", posexplode(array(start, end)).alias("edge", "day"))
        .groupBy(*keys, "day")
        .agg(
            count_if(is_start).alias("n_starts"),
            count_if(~is_start).alias("n_ends"),
            F.max(when(is_start, end)).alias("reach"),
        )
    )
    start_totals = daily_events.select(
        *keys,
        col("day").alias("start"),
        zeroifnull(F.sum("n_ends").over(preceding_days)).alias("n_over"),
        F.max("reach").over(preceding_days).alias("covered_until"),
    )
    end_totals = daily_events.select(
        *keys, col("day").alias("end"), F.sum("n_starts").over(by_day).alias("n_begun")
    )
    gap = start - col("covered_until") - 1
    return lookup_join(
        lookup_join(intervals, start_totals, [*keys, "start"]),
        end_totals,
        [*keys, "end"],
    ).select(
        "row_id",
        "usable",
        when(col("usable"), col("n_begun") - col("n_over") - 1).alias("n_overlaps"),
        when(col("usable"), when(gap < 0, 0).otherwise(gap))
        .cast("int")
        .alias("gap_days"),
    )


def audit_diet_proportions(diets: DataFrame) -> DataFrame:
    """Check that the proportions of each diet, premix and pellet sum to 100 percent, within 1 percentage point."""
    keys = ["study_seq", "sheet", "diet_code"]
    recipe_rows = diets.filter(
        col("sheet").isin(*RECIPE_SHEETS) & col("diet_code").isNotNull()
    )
    total = F.round(F.sum("amount"), _DECIMALS)
    finding = (
        when(bool_or(col("unnamed") | col("amount").isNull()), "incomplete")
        .when(F.min("amount") < 0, "negative")
        .when(total.between(99, 101), "ok")
        .when(total.between(0.99, 1.01), "fractions")
        .otherwise("off_total")
    )
    return (
        select_distinct_rows(
            recipe_rows, *keys, col("component").isNull().alias("unnamed"), "amount"
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("n_components"),
            total.alias("total_pct"),
            finding.alias("finding"),
        )
    )


def reconcile_intake(intake: DataFrame, tolerance_kg: float = 0.1) -> DataFrame:
    """Reconcile daily totals of feeder visits with the reported daily intake, for studies that record visits."""
    keys = [*ANIMAL_KEY, "record_date"]
    has_keys = col("animal_id").isNotNull() & col("record_date").isNotNull()
    valid_intake = intake.filter(has_keys & is_plausible("dmi_kg")).withColumn(
        "visit", col("sheet") == "IntakeIntraday"
    )
    visit_study_rows = semi_join(
        valid_intake,
        valid_intake.filter("visit").select("study_seq").distinct(),
        ["study_seq"],
    )
    is_visit = col("visit")
    daily = col("daily_kg")
    intraday = col("intraday_kg")
    finding = (
        when(intraday.isNull(), "daily_only")
        .when(daily.isNull(), "intraday_only")
        .when(F.round(F.abs(daily - intraday), _DECIMALS) <= tolerance_kg, "agree")
        .otherwise("differ")
    )
    return (
        select_distinct_rows(visit_study_rows, *keys, "visit", "dmi_kg")
        .groupBy(*keys)
        .agg(
            max_by("dmi_kg", when(~is_visit, col("row_id"))).alias("daily_kg"),
            F.sum(when(is_visit, col("dmi_kg"))).alias("intraday_kg"),
            count_if(is_visit).alias("n_visits"),
        )
        .withColumn("finding", finding)
    )


def find_weight_jumps(
    production: DataFrame, tolerance_kg: float = 20, kg_per_day: float = 3
) -> DataFrame:
    """Find weights that differ from the animal's previous weight by more than gut fill and growth can explain."""
    by_date = Window.partitionBy(*ANIMAL_KEY).orderBy("record_date")
    max_change_kg = tolerance_kg + kg_per_day * datediff("record_date", "previous_date")
    return (
        get_latest_daily_weights(production)
        .withColumn("previous_date", lag("record_date").over(by_date))
        .withColumn("previous_kg", lag("weight_kg").over(by_date))
        .withColumn("change_kg", col("weight_kg") - col("previous_kg"))
        .filter(F.round(F.abs("change_kg"), _DECIMALS) > max_change_kg)
    )
