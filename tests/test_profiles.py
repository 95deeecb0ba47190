"""Tests for sketch and sample accuracy against exact counts, and for feed name harmonisation."""

import numpy as np
import pytest
from herdpool.operators.ingredients import FEED_WORDS, harmonise_ingredient_names
from herdpool.queries import curation
from herdpool.sources.tables import read_table
from herdpool.storage.versions import read_published
from tests.support import collect_sorted, run_sql, table


@pytest.fixture(params=["data_dir", "messy_dir"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def fetch_sorted_rows(source_dir: str, sql: str) -> list[tuple]:
    return sorted(tuple(row.values()) for row in run_sql(source_dir, sql).to_pylist())


def test_approx_quantiles_are_within_rank_error_tolerance(spark, source):
    exact = fetch_sorted_rows(
        source,
        """SELECT sheet, span, list(ch4)
        FROM (SELECT *, unnest([strftime(measured_at, '%Y-%m'), 'all']) AS span FROM gas_measurements)
        WHERE measured_at IS NOT NULL AND ch4 > 0 AND ch4 <= 1500 GROUP BY ALL""",
    )
    actual = collect_sorted(curation.approx_emission_quantiles(spark, source))
    assert [row[:3] for row in actual] == [
        (sheet, span, len(values)) for sheet, span, values in exact
    ]
    for (_, _, n, *estimates), (*_, values) in zip(actual, exact):
        for quantile, estimate in zip(
            [0.01, 0.25, 0.5, 0.75, 0.99], estimates, strict=True
        ):
            assert np.less(values, estimate).sum() <= (quantile + 0.002) * n + 1
            assert np.less_equal(values, estimate).sum() >= (quantile - 0.002) * n - 1


def test_groups_spelling_variants_and_keeps_distinct_feeds_separate(spark):
    cases = {
        "maize silage": (20, "maize silage", "exact"),
        "Maize  Silage ": (1, "maize silage", "formatting"),
        "silage, maize": (2, "maize silage", "word_order"),
        "corn silage": (3, "maize silage", "regional_name"),
        "cornn silage": (1, "maize silage", "misspelling"),
        "maizesilage": (1, "maize silage", "misspelling"),
        "maize sialge": (1, "maize silage", "misspelling"),
        "pea meal": (5, "pea meal", "exact"),
        "tea meal": (4, "tea meal", "exact"),
        "vitamin E": (9, "vitamin e", "exact"),
        "vitamin D": (1, "vitamin d", "exact"),
        "mix 60:40": (9, "mix 60 40", "exact"),
        "mix 40:60": (1, "mix 40 60", "exact"),
    }
    names = [name for name, (count, *_) in cases.items() for _ in range(count)] + [
        "D1",
        None,
        " ",
    ]
    diets = table(
        spark,
        "diet_entries",
        [{"component": n} for n in names],
        study_seq=1,
        sheet="FeedComponents",
        diet_code="D1",
    )
    expected = sorted(
        (name, ingredient, match_type, count, 1)
        for name, (count, ingredient, match_type) in cases.items()
    )
    assert collect_sorted(harmonise_ingredient_names(diets.union(diets))) == expected


def test_rare_valid_feed_is_not_treated_as_misspelling(spark):
    cases = {
        "rapeseed meal": (20, "rapeseed meal"),
        "grapeseed meal": (1, "grapeseed meal"),
        "oats": (20, "oats"),
        "fats": (1, "fats"),
        "otas": (1, "oats"),
        "pea meal": (20, "pea meal"),
        "ear meal": (1, "ear meal"),
        "eax meal": (1, "eax meal"),
        "soybean meal": (20, "soybean meal"),
        "soya bean meal": (1, "soybean meal"),
        "sorgo": (20, "sorgo"),
        "sorbo": (6, "sorbo"),
        "sargo": (1, "sargo"),
    }
    records = [
        {"study_seq": study, "component": name}
        for name, (n_studies, _) in cases.items()
        for study in range(n_studies)
    ]
    diets = table(spark, "diet_entries", records, sheet="FeedComponents")
    actual = harmonise_ingredient_names(diets, known_words=[*FEED_WORDS, "sargo"])
    assert dict(collect_sorted(actual, "component", "ingredient")) == {
        name: feed for name, (_, feed) in cases.items()
    }


def test_stored_dataset_harmonises_to_twenty_ingredients(spark, data_root):
    actual = curation.harmonise_ingredient_names(spark, str(data_root / "sf0.1"))
    assert len(set(collect_sorted(actual, "ingredient"))) == 20
