"""Normalisation of feed names across the spellings, word orders and regional synonyms that labs use."""

from collections.abc import Collection, Mapping
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    explode,
    forall,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    min_by,
    overlay,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from herdpool.functions.planning import typed_literal
from herdpool.functions.text import deletion_keys, folded
from herdpool.operators.measurements import select_distinct_rows
from herdpool.operators.skew import anti_join, lookup_join
from herdpool.storage.scratch import materialize
from herdpool.template import RECIPE_SHEETS

# Maps regional crop synonyms to the canonical word used for matching.
REGIONAL_WORDS = {
    "alfalfa": "lucerne",
    "canola": "rape",
    "corn": "maize",
    "flax": "linseed",
    "flaxseed": "linseed",
    "milo": "sorghum",
    "peanut": "groundnut",
    "rapeseed": "rape",
    "soya": "soy",
    "soyabean": "soy",
    "soybean": "soy",
}

# Valid words in feed names. A name made only of these is never treated as a misspelling, however rare it is.
FEED_WORDS = (
    "bagasse barley bean beans beet bran cake cane carob cassava chaff clover cob cottonseed dust ear fat fats fish "
    "flour germ gluten grain grains grape grapeseed grass hay hemp hop hops hull hulls husk husks kale leaf lentil "
    "lime lupin malt meal meat milk millet molasses oat oats oil palm pea pear peas peat peel pod pods pomace pulp "
    "rice rye salt seed seeds silage soda stover straw sunflower tea triticale urea vetch wheat whey yeast"
).split()

# Suffixes of regional words that are sometimes written separately, as in "soya bean".
_LOOSE_ENDINGS = ("bean", "nut", "seed")
# Typos rarely recur across studies. A name is not corrected if its study count reaches both this minimum and
# this fraction of the correction candidate's study count.
_WIDESPREAD_STUDIES, _WIDESPREAD_SHARE = 5, 0.25


def harmonise_ingredient_names(
    diets: DataFrame,
    regional_words: Mapping[str, str] = REGIONAL_WORDS,
    known_words: Collection[str] = FEED_WORDS,
    min_frequency_ratio: float = 3,
) -> DataFrame:
    """Map every spelling of a feed (``component``) to the feed's most common spelling (``ingredient``).

    Spellings match if they have the same words, ignoring case, punctuation, order and the synonyms in
    ``regional_words``. A feed is treated as a misspelling if it is one edit away from a feed with at least
    ``min_frequency_ratio`` times as many rows. Numbers and single letters, as in "vitamin E 50", are never
    corrected, nor are names that consist of ``known_words`` or that many studies use.
    ``matched_by`` records which rule applied. References to a study's own recipe codes are excluded.
    """
    spellings = materialize(_count_spellings(diets, regional_words))
    valid_words = sorted({*known_words, *regional_words, *regional_words.values()})
    spelling_priority = struct(
        -col("n_rows"), col("component") != col("plain"), "component"
    )
    feeds = spellings.groupBy("feed").agg(
        F.sum("n_rows").alias("weight"),
        F.max("n_studies").alias("spread"),
        bool_or(forall("words", lambda word: word.isin(*valid_words))).alias(
            "is_known"
        ),
        min_by(struct("component", "plain", "words"), spelling_priority).alias("name"),
    )
    corrections = _find_spelling_corrections(
        lookup_join(spellings, feeds.drop("name"), ["feed"]), min_frequency_ratio
    )
    matched_by = (
        when(col("meant").isNotNull(), "misspelling")
        .when(col("component") == col("name.component"), "exact")
        .when(col("plain") == col("name.plain"), "formatting")
        .when(col("words") == col("name.words"), "word_order")
        .otherwise("regional_name")
    )
    corrected = lookup_join(spellings, corrections, ["feed"]).withColumn(
        "feed", coalesce("meant", "feed")
    )
    return lookup_join(corrected, feeds, ["feed"]).select(
        "component",
        col("name.plain").alias("ingredient"),
        matched_by.alias("matched_by"),
        "n_rows",
        "n_studies",
    )


def _count_spellings(diets: DataFrame, regional_words: Mapping[str, str]) -> DataFrame:
    recipe_rows = diets.filter(col("sheet").isin(*RECIPE_SHEETS))
    recipe_codes = recipe_rows.select(
        "study_seq", folded("diet_code").alias("code")
    ).distinct()
    usage_counts = (
        select_distinct_rows(recipe_rows, "study_seq", "component")
        .groupBy("study_seq", "component")
        .count()
    )
    words = regexp_extract_all(
        lower("component"), lit(r"[\p{L}\p{M}]+|\p{N}+(?:[.,]\p{N}+)?"), 0
    )
    synonym_map = typed_literal(dict(regional_words), "map<string, string>")
    joined_words = array_join(words, " ")
    for word, suffix in product(regional_words, _LOOSE_ENDINGS):
        if word.endswith(suffix):
            joined_words = regexp_replace(
                joined_words, rf"\b{word.removesuffix(suffix)} {suffix}\b", word
            )
    canonical_words = transform(
        split(joined_words, " "), lambda word: coalesce(synonym_map[word], word)
    )
    # Preserve the order of grade tokens (numbers and single letters): a 60:40 mix is not a 40:60 mix.
    grades = array_join(
        F.filter(words, lambda word: word.rlike(r"\A(?:.\z|\p{N})")), " "
    )
    return (
        anti_join(
            usage_counts.withColumn("code", folded("component")),
            recipe_codes,
            ["study_seq", "code"],
        )
        .groupBy("component")
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_studies"))
        .withColumns(
            {
                "plain": array_join(words, " "),
                "words": sort_array(words),
                "grades": grades,
            }
        )
        .withColumn("feed", concat_ws(" ", sort_array(canonical_words), "grades"))
        .filter(col("plain") != "")
    )


def _find_spelling_corrections(
    spellings: DataFrame, min_frequency_ratio: float
) -> DataFrame:
    """Map each misspelt ``feed`` to its correction, returned in ``meant``.

    Spellings one edit apart share a deletion key. Each is compared only with the most frequent feed for that key,
    which avoids pairwise comparison. A target must not be a misspelling itself, which prevents chained corrections.
    """
    keyed_spellings = spellings.withColumn(
        "key", explode(deletion_keys(col("plain"), 1))
    )
    most_frequent = F.max(struct("weight", "feed", "n_rows", "spread", "plain"))
    candidates = keyed_spellings.groupBy("key", "grades").agg(
        most_frequent.alias("leader")
    )
    is_widespread = col("spread") >= greatest(
        lit(_WIDESPREAD_STUDIES), _WIDESPREAD_SHARE * col("leader.spread")
    )
    corrections = (
        lookup_join(
            keyed_spellings.filter(~col("is_known")), candidates, ["key", "grades"]
        )
        .filter(
            (col("leader.weight") >= min_frequency_ratio * col("weight"))
            & (col("leader.feed") != col("feed"))
        )
        .filter(~is_widespread & _is_one_edit_apart(col("plain"), col("leader.plain")))
        .groupBy("feed")
        .agg(F.max("leader")["feed"].alias("meant"))
    )
    return anti_join(
        corrections, corrections.select(col("feed").alias("meant")), ["meant"]
    )


def _is_one_edit_apart(left: Column, right: Column) -> Column:
    """Check whether two strings differ by at most one insertion, deletion, substitution or adjacent transposition."""

    def transpose_at(position: Column) -> Column:
        return overlay(left, reverse(substr(left, position, lit(2))), position)

    positions = sequence(lit(1), length(left))
    return (levenshtein(left, right, 1) >= 0) | exists(
        positions, lambda position: transpose_at(position) == right
    )
