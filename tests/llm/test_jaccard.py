from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from herdpool.llm import queries
from herdpool.llm.definitions import SIMILARITY_COMPONENTS_SQL
from herdpool.llm.jaccard import (
    drop_near_duplicates,
    link_counts,
    find_similarity_components,
)
from herdpool.llm.set_trie import SetTrie
from tests.llm.corpus import (
    make_documents_df,
    random_sentence,
    random_words,
    run_corpus_sql,
)
from tests.support import assert_same_table, collect_sorted


def brute_force(texts: list[str], n: int, percent: int) -> list[tuple]:
    tokenized = [text.encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} - {()}
        for words in tokenized
    ]
    labels, n_links = list(range(len(texts))), [0] * len(texts)
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= percent * len(left | right):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
            n_links[a] += 1
            n_links[b] += 1
    return [
        (doc_id, len(shingle_sets[doc_id]), label, n_links[doc_id])
        for doc_id, label in enumerate(labels)
    ]


def make_near_duplicate(rng: Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with up to ``n_edits`` random insertions, deletions or substitutions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words


@given(
    st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=1),
    st.integers(51, 100),
    st.integers(0, 3),
)
def test_trie_links_match_brute_force(block_sets, percent, first_indexed):
    sets = [
        {40 * block + n for block in blocks for n in range(5 * block + 1)}
        for blocks in block_sets
    ]
    indexed_rows = range(first_indexed, len(sets))
    probes = np.arange(0, len(sets), 1 + first_indexed % 2)
    trie = SetTrie(
        [np.array(sorted(elements), np.uint64) for elements in sets], indexed_rows
    )
    pairs = [(a, b) for a in indexed_rows for b in probes if a != b]
    expected = {
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }
    assert {
        (row, probe)
        for row, matches in trie.links(probes, percent)
        for probe in matches
    } == expected


@pytest.mark.parametrize(
    "n_words, percent, slice_shingles", [(4, 85, 400_000), (5, 80, 4000), (1, 55, 4000)]
)
def test_components_and_link_counts_match_brute_force(
    spark, n_words, percent, slice_shingles
):
    rng = Random(percent)
    texts = []
    for length in [*range(1, 30), *range(30, 200, 2)]:
        words = random_words(rng, length)
        texts += [
            words,
            make_near_duplicate(
                rng, words, 1 + length * (100 - percent) // (130 * n_words)
            ),
        ]
    cluster_seed, chain, shared_prefix = (random_words(rng, 70) for _ in range(3))
    texts += [
        make_near_duplicate(rng, cluster_seed, rng.randint(0, 3)) for _ in range(120)
    ]
    texts += [chain := make_near_duplicate(rng, chain, 1) for _ in range(40)]
    texts += [shared_prefix + random_words(rng, rng.randint(5, 40)) for _ in range(40)]
    texts = [
        " ".join(words)
        for words in [*rng.sample(texts, len(texts)), *texts[::20], [], []]
    ]
    args = make_documents_df(spark, enumerate(texts)), n_words, percent, slice_shingles
    result_df = find_similarity_components(*args).join(link_counts(*args), "doc_id")
    assert collect_sorted(result_df) == brute_force(texts, n_words, percent)


def test_similarity_threshold_is_inclusive(spark):
    texts = []
    for n in range(1, 61):
        words = [f"w{n}x{i}" for i in range(20 * n)]
        texts += [words, words[: 17 * n]] if n % 2 else [words[: 18 * n], words[n:]]
    result_df = find_similarity_components(
        make_documents_df(spark, enumerate(map(" ".join, texts))),
        shingle_words=1,
        percent=85,
    )
    assert collect_sorted(result_df, "doc_id", "component_id") == [
        (doc_id, doc_id // 2 * 2) for doc_id in range(120)
    ]


def test_templated_documents_link_only_through_those_with_short_suffixes(spark):
    def make_templated_texts(name: str, suffix_lengths: list[int]) -> list[str]:
        template = [f"{name}{i}" for i in range(102)]
        suffixes = (
            [f"{name}{row}x{i}" for i in range(length)]
            for row, length in enumerate(suffix_lengths)
        )
        return [" ".join(template + suffix) for suffix in suffixes]

    # Two documents whose suffixes total 18 words are exactly at the similarity threshold.
    texts = [
        *make_templated_texts("a", [10] * 60 + [9, 9]),
        *make_templated_texts("b", [11, 12] * 30 + [7]),
        *make_templated_texts("c", [18, 19] * 30 + [0]),
    ]
    expected = [row[:3] for row in brute_force(texts, 1, 85)]
    assert len({component for *_, component in expected}) == 61 + 31 + 31
    assert (
        collect_sorted(
            find_similarity_components(
                make_documents_df(spark, enumerate(texts)), 1, 85, slice_shingles=2000
            )
        )
        == expected
    )


def test_edge_case_rows_are_clustered_and_deduplicated(spark):
    long_text = random_sentence(Random(0), 60_004)
    cases = [
        (None, "alone without an id", 1, None, True),
        (None, "Two  words", 1, 5, False),
        (1, None, 0, 1, True),
        (2, "", 0, 2, True),
        (3, " \n", 0, 3, True),
        (4, " \n", 0, 4, True),
        (5, "two words", 1, 5, True),
        (5, "two words", 1, 5, False),
        (6, "TWO\twords\r\n", 1, 5, False),
        (6, "École", 1, 6, True),
        (7, "école", 1, 7, True),
        (8, long_text, 60_000, 8, True),
        (9, f"{long_text} more", 60_001, 8, False),
    ]
    docs_df = make_documents_df(spark, [case[:2] for case in cases])
    assert sorted(
        collect_sorted(find_similarity_components(docs_df)), key=str
    ) == sorted(((c[0], *c[2:4]) for c in cases), key=str)
    assert collect_sorted(drop_near_duplicates(docs_df)) == collect_sorted(
        make_documents_df(spark, [case[:2] for case in cases if case[4]])
    )


def test_empty_input_returns_no_rows(spark):
    assert find_similarity_components(make_documents_df(spark, [])).count() == 0


def test_stored_corpus_components_match_reference_sql(spark, data_dir):
    expected = run_corpus_sql(data_dir, "documents", SIMILARITY_COMPONENTS_SQL)
    assert_same_table(
        queries.similarity_components(spark, data_dir).toArrow(), expected
    )
