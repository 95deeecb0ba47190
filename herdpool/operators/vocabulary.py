"""Match free-text entries to the controlled vocabularies of breeds and fiber assays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    get,
    length,
    levenshtein,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_extract,
    sequence,
    struct,
    trim,
    when,
    zeroifnull,
)

from herdpool.functions.text import deletion_keys
from herdpool.operators.measurements import select_distinct_rows
from herdpool.operators.skew import semi_join, lookup_join
from herdpool.template import FIBER_CODES, NUTRIENT_SHEET

BREED_FIELDS = ("breed", "code3", "code2", "annex")

# Lookup fields in priority order, mapped to their ``matched_on`` labels.
_MATCH_LEVELS = {"breed": "name", "code3": "code3", "code2": "code2"}


def clean_vocabulary(records: DataFrame) -> DataFrame:
    """Trim the breed list's fields, convert empty values to null, and flag 3-letter codes shared by several breeds."""
    cleaned = records.withColumns({name: _clean_field(name) for name in BREED_FIELDS})
    code_counts = cleaned.groupBy("code3").count()
    return lookup_join(cleaned, code_counts, ["code3"]).select(
        *records.columns, (zeroifnull("count") > 1).alias("code3_shared")
    )


def resolve_breeds(animals: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace ``breed`` with ``outcome``, ``matched_on``, ``breed_name`` and ``code3``, one row per input row."""
    is_unique_match = col("n_hits") == 1
    outcome = (
        when(col("entry").isNull(), "missing")
        .when(col("n_hits").isNull(), "unknown")
        .when(is_unique_match, "matched")
        .otherwise("ambiguous")
    )
    entries = animals.withColumn("entry", lower(_clean_field("breed")))
    return lookup_join(entries, _build_lookup_keys(vocabulary), ["entry"]).select(
        *animals.drop("breed").columns,
        outcome.alias("outcome"),
        get(lit(list(_MATCH_LEVELS.values())), "level").alias("matched_on"),
        *(
            when(is_unique_match, col(name)).alias(name)
            for name in ("breed_name", "code3")
        ),
    )


def suggest_breeds(
    animals: DataFrame, vocabulary: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest breed name for each unmatched entry, if one is within an edit distance of ``max_edits``.

    Ties are broken by lowest ``line_no``, or by name in code point order if the vocabulary has no such column.
    """
    entry, name = col("entry"), lower("breed")
    unmatched = (
        select_distinct_rows(
            animals, "study_seq", lower(_clean_field("breed")).alias("entry")
        )
        .filter(entry.isNotNull())
        .groupBy("entry")
        .agg(count("*").alias("n_rows"), count_distinct("study_seq").alias("n_studies"))
        .join(_build_lookup_keys(vocabulary), "entry", "left_anti")
    )
    breeds = vocabulary.dropna(subset="breed")
    # Prefilter by length: an entry much longer than every name cannot match and would generate many deletion keys.
    length_range = sequence(length(name) - max_edits, length(name) + max_edits)
    lengths = breeds.select(explode(length_range).alias("length")).distinct()
    eligible_entries = semi_join(
        unmatched.select("entry", length(entry).alias("length")), lengths, ["length"]
    )
    candidates = lookup_join(
        eligible_entries.withColumn("key", explode(deletion_keys(entry, max_edits))),
        breeds.withColumn("key", explode(deletion_keys(name, max_edits))),
        ["key"],
        "inner",
    )
    sort_key = struct(
        "edits", "line_no" if "line_no" in vocabulary.columns else "breed"
    )
    best_matches = (
        candidates.withColumn("edits", levenshtein(entry, name))
        .filter(col("edits") <= max_edits)
        .groupBy("entry")
        .agg(
            min_by("breed", sort_key).alias("suggestion"),
            F.min("edits").alias("edit_distance"),
        )
    )
    return unmatched.join(best_matches, "entry", "left")


def classify_fiber_fractions(diets: DataFrame) -> DataFrame:
    """Label each nutrient value with its fiber assay. The standard assay is amylase-treated and ash-free."""
    code = when(col("component").isin(*FIBER_CODES), col("component"))
    amylase = code.startswith("a")
    ash_free = code.endswith("om")
    return select_distinct_rows(
        diets.filter(col("sheet") == NUTRIENT_SHEET), "component", "amount"
    ).withColumns(
        {
            "fiber_family": regexp_extract(code, "[AN]DF", 0),
            "amylase": amylase,
            "ash_free": ash_free,
            "is_standard": amylase & ash_free,
        }
    )


def _clean_field(name: str) -> Column:
    """Trim a field, converting an empty string or a dash placeholder to null."""
    return when(~trim(name).isin("", "-"), trim(name))


def _build_lookup_keys(vocabulary: DataFrame) -> DataFrame:
    """Build a lookup table with one row per ``entry``, describing its highest-priority match level."""
    keys = posexplode(array(*map(lower, _MATCH_LEVELS))).alias("level", "entry")
    return (
        vocabulary.select("breed", "code3", keys)
        .dropna(subset="entry")
        .groupBy("entry", "level")
        .agg(
            count("*").alias("n_hits"),
            F.min("breed").alias("breed_name"),
            F.min("code3").alias("code3"),
        )
        .groupBy("entry")
        .agg(F.min(struct("level", "n_hits", "breed_name", "code3")).alias("hit"))
        .select("entry", "hit.*")
    )
