"""Detect license notices with ordered :mod:`~herdpool.llm.license_rules`, using built-in functions and no shuffle.

Keywords are located with one set lookup per word. Rules are evaluated only on the context window of each keyword,
and the first matching rule produces the detection. Overlaps are then resolved: a higher priority suppresses a lower
one, and at equal priority a detection suppresses those it contains. Runtime is linear in the text length.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_remove,
    concat,
    exists,
    format_string,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_count,
    regexp_substr,
    replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    try_element_at,
    when,
)

from herdpool.functions.planning import typed_literal
from herdpool.llm.expressions import let, text_or_empty
from herdpool.llm.license_rules import BASE_PHRASES, LICENSE_RULES, Rule

# Number of words on each side of a keyword that a rule is matched against.
CONTEXT_WORDS = 20

# Split on non-alphanumeric ASCII characters. All non-ASCII characters count as word characters.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_RULES_BY_KEYWORD_SCHEMA = "map<string, array<struct<cue: string, pattern: string, label: string, priority: int, confidence: double>>>"
_SPELLING_VARIANTS = {"licence": "license"}


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] = LICENSE_RULES,
    phrases: Sequence[Rule] = BASE_PHRASES,
) -> DataFrame:
    """Scan each row's full ``text`` and return ``doc_id``, ``n_words``, ``notices``, ``mentions`` and ``score``.

    ``notices`` holds the unsuppressed detections of ``rules``, and ``mentions`` holds all matches of ``phrases``.
    Both are arrays of ``label, first_word, last_word, confidence`` in text order, with zero-based word positions.
    If two detections have the same span and priority, the one with the earlier keyword is kept. ``score`` is the
    maximum confidence across both arrays, or 0 if they are empty.

    Null or empty text yields no words and no detections, and there is no limit on text length. Null ids and
    duplicate rows are preserved. Empty input returns an empty DataFrame.
    """

    def build_result(words: Column, keyword_positions: Column) -> Column:
        notices = let(
            _match_rules(words, keyword_positions, rules, _SPELLING_VARIANTS),
            _drop_suppressed,
        )
        mentions = _match_rules(words, keyword_positions, phrases, {})
        return struct(
            size(words).cast("bigint").alias("n_words"),
            _format_detections(notices).alias("notices"),
            _format_detections(mentions).alias("mentions"),
        )

    def scan_words(words: Column) -> Column:
        # Unicode lowercasing is faster than ASCII-only lowercasing and can only add candidates.
        positions = transform(
            words, lambda word, pos: when(lower(word).isin(keywords), pos)
        )
        return let(
            array_compact(positions),
            lambda keyword_positions: build_result(words, keyword_positions),
        )

    keywords = sorted(
        {*(rule.keyword.lower() for rule in (*rules, *phrases)), *_SPELLING_VARIANTS}
    )
    words = array_remove(split(text_or_empty(), _SEPARATOR_PATTERN), "")
    confidences = concat("notices.confidence", "mentions.confidence", lit([0.0]))
    return docs.select("doc_id", inline(array(let(words, scan_words)))).withColumn(
        "score", array_max(confidences)
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _match_rules(
    words: Column,
    positions: Column,
    rules: Sequence[Rule],
    spelling_variants: dict[str, str],
) -> Column:
    """Return a detection for the first matching rule, if any, at each keyword position."""
    rules_by_keyword = {}
    for rule in rules:
        rules_by_keyword.setdefault(rule.keyword, []).append(
            rule._asdict()
            | {"cue": rule.cue, "pattern": f"(?<= )(?:{rule.pattern})(?= )"}
        )
    rule_lookup = typed_literal(rules_by_keyword, _RULES_BY_KEYWORD_SCHEMA)

    def normalize_span(first: Column, last: Column) -> Column:
        # Inside a lambda, slice() would copy the entire word array for each keyword.
        span_words = transform(sequence(first, last), lambda pos: get(words, pos))
        text = _ascii_lower(array_join(span_words, " "))
        for variant, canonical in spelling_variants.items():
            text = replace(text, lit(variant), lit(canonical))
        return text

    def detect_at(pos: Column) -> Column:
        context = format_string(
            " %s @%s ",
            normalize_span(pos - CONTEXT_WORDS, pos - 1),
            normalize_span(pos, pos + CONTEXT_WORDS),
        )
        candidate_rules = try_element_at(rule_lookup, normalize_span(pos, pos))
        return when(
            candidate_rules.isNotNull(),
            let(context, lambda context: _first_match(context, candidate_rules, pos)),
        )

    return array_compact(transform(positions, detect_at))


def _first_match(context: Column, rules: Column, keyword_pos: Column) -> Column:
    def build_detection(rule: Column, match: Column) -> Column:
        n_before, n_after = (
            regexp_count(substring_index(match, "@", side), lit(" "))
            for side in (1, -1)
        )
        fields = [
            rule[name].alias(name) for name in ("label", "priority", "confidence")
        ]
        return struct(
            *fields,
            (keyword_pos - n_before).alias("first_word"),
            (keyword_pos + n_after).alias("last_word"),
        )

    def apply_rule(rule: Column) -> Column:
        match = regexp_substr(context, rule["pattern"])
        return let(
            match, lambda match: when(match.isNotNull(), build_detection(rule, match))
        )

    candidate_rules = F.filter(rules, lambda rule: context.contains(rule["cue"]))
    return get(array_compact(transform(candidate_rules, apply_rule)), 0)


def _drop_suppressed(detections: Column) -> Column:
    """Drop detections that have no label or are suppressed by an overlapping detection.

    Each word is the keyword of at most one detection, so only nearby array elements need an overlap check.
    """

    def is_suppressed(current: Column, index: Column) -> Column:
        def suppresses(other: Column, other_index: Column) -> Column:
            overlaps = (other["first_word"] <= current["last_word"]) & (
                current["first_word"] <= other["last_word"]
            )
            contains = (other["first_word"] <= current["first_word"]) & (
                current["last_word"] <= other["last_word"]
            )
            is_longer = (
                other["last_word"] - other["first_word"]
                > current["last_word"] - current["first_word"]
            )
            wins_tiebreak = (
                (other["priority"] == current["priority"])
                & contains
                & (is_longer | (other_index < index))
            )
            return overlaps & (
                (other["priority"] > current["priority"]) | wins_tiebreak
            )

        neighbor_indices = sequence(
            greatest(index - 2 * CONTEXT_WORDS, lit(0)),
            least(index + 2 * CONTEXT_WORDS, size(detections) - 1),
        )
        return exists(
            neighbor_indices,
            lambda other_index: suppresses(get(detections, other_index), other_index),
        )

    return F.filter(
        detections,
        lambda current, index: current["label"].isNotNull()
        & ~is_suppressed(current, index),
    )


def _format_detections(detections: Column) -> Column:
    field_names = ("label", "first_word", "last_word", "confidence")
    return transform(
        detections,
        lambda detection: struct(
            *(detection[name].alias(name) for name in field_names)
        ),
    )
