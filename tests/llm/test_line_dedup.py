from collections import Counter
from itertools import product
from random import Random
from time import monotonic

import numpy as np
import pytest
from pyspark.sql.functions import array, col, explode, greatest, levenshtein, lit

from herdpool.llm import line_dedup, queries
from herdpool.llm.edit_distance import (
    edit_distance_upper_bound,
    within_edit_limit,
    within_edits,
)
from herdpool.llm.line_dedup import deduplicate_lines, line_dedup_report
from herdpool.session import settings
from herdpool.storage.scratch import Workspace
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_documents_df,
    random_sentence,
    read_stored_rows,
)
from tests.support import make_df, physical_plan, collect_sorted

NOTICE = "Subscribe to the herd newsletter, issue 17 of the year"


def add_typos(rng: Random, text: str, n_edits: int, alphabet: str = "abé😀") -> str:
    """Apply up to ``n_edits`` random character insertions, deletions or substitutions to the text."""
    for _ in range(n_edits):
        pos = rng.choice(
            [0, len(text), rng.randint(0, len(text)), rng.randint(0, len(text))]
        )
        text = (
            text[:pos]
            + rng.choice(["", *alphabet[:2], "", *alphabet[2:]])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def is_within_edit_distance(a: str, b: str, k: int) -> bool:
    if a == b or k == 0 or abs(len(a) - len(b)) > k:
        return a == b
    prefix_len = next(
        (pos for pos, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    return any(
        is_within_edit_distance(a[prefix_len + i :], b[prefix_len + j :], k - 1)
        for i, j in ((1, 1), (0, 1), (1, 0))
    )


def is_within_edit_ratio(a: str, b: str) -> bool:
    """Return whether the longer string has at least 60 characters and the edit distance is at most 5% of its length.

    Uses the full Levenshtein matrix.
    """
    k = max(len(a), len(b)) // 20
    if (
        k < 3
        or abs(len(a) - len(b)) > k
        or sum(a[pos : pos + 8] not in b for pos in range(0, len(a), 8)) > k
    ):
        return False
    b_chars = np.array(list(b))
    offsets = np.arange(len(b) + 1)
    row = offsets
    for char in a:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (b_chars != char))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1] <= k


def brute_force(docs: list[tuple], k: int) -> list[tuple]:
    seen_by_length, removed = {}, []
    line_counts = Counter(
        line.strip(" ") for _, text in docs for line in text.split("\n") if line.strip()
    )
    for doc_id, text in sorted(docs):
        removed.append((doc_id, []))
        for line_number, line in enumerate(
            line.strip(" ") for line in text.split("\n")
        ):
            lengths = (
                range(max(32, len(line) - k), len(line) + k + 1)
                if len(line) >= 32
                else ()
            )
            is_near_duplicate = any(
                is_within_edit_distance(line, other, k)
                for length in lengths
                for other in seen_by_length.get(length, ())
            )
            is_near_duplicate = is_near_duplicate or any(
                is_within_edit_ratio(line, other)
                for seen in seen_by_length.values()
                for other in seen
            )
            if (
                is_near_duplicate
                or (len(line) >= 10 or line_counts[line] >= 10)
                and line in seen_by_length.get(len(line), ())
            ):
                removed[-1][1].append(line_number)
            seen_by_length.setdefault(len(line), set()).add(line)
    return removed


@pytest.mark.parametrize("k", [0, 1, 2, 5, 30])
def test_banded_bit_parallel_edit_check_matches_levenshtein(spark, k):
    rng = Random(k)
    texts = [
        "".join(rng.choices("abé😀", k=rng.randint(0, 40 + 2 * k))) for _ in range(1500)
    ]
    texts += [text * 40 for text in texts[:60]]
    pairs_df = make_df(
        spark,
        "a string, b string",
        [(a, add_typos(rng, a, rng.randint(0, 3 * k + 2))) for a in texts],
    )
    result_df = pairs_df.select(
        within_edits(col("a"), col("b"), k).alias("banded"), levenshtein("a", "b") <= k
    )
    assert set(collect_sorted(result_df)) == {(False, False), (True, True)}


@pytest.mark.parametrize("k", [1, 2, 3])
def test_finds_all_near_duplicates_across_line_lengths(spark, k):
    rng = Random(k)
    originals = [
        random_sentence(rng, 90)[:length]
        for length in (*range(8, 70, 3), 127, 128, 143, 144, 255, 256)
    ]
    lines = [
        add_typos(rng, line, rng.randint(0, k + 2))
        for line in originals
        for _ in range(20)
    ]
    rng.shuffle(lines)
    docs = [(doc_id, "\n".join(lines[doc_id::60])) for doc_id in range(60)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        report_df = line_dedup_report(
            make_documents_df(spark, docs), max_edits=k, tile_lines=4
        )
        assert collect_sorted(report_df, "doc_id", "removed_lines") == brute_force(
            docs, k
        )


def test_edge_case_rows_preserve_columns_and_non_duplicate_lines(spark):
    long_line = random_sentence(Random(0), 12_000)
    cases = [
        (None, f"Yes.\n{NOTICE}", f"Yes.\n{NOTICE}"),
        (1, f"Yes.\n\n  {NOTICE.replace('17', '28')} \nlast\n", "Yes.\n\nlast\n"),
        (2, NOTICE, ""),
        (3, None, None),
        (4, "", ""),
        *[(5, "said twice here\nsaid twice here", "said twice here")] * 2,
        (5, "another text of the same id", "another text of the same id"),
        (6, long_line, long_line),
        (7, f"x{long_line}y\nend", "end"),
        (8, "the same line\n" * 50_000, "the same line\n"),
    ]
    docs_df = make_documents_df(spark, [case[:2] for case in cases])
    deduplicated_df = deduplicate_lines(docs_df)
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert collect_sorted(deduplicated_df) == collect_sorted(
        make_documents_df(spark, [(doc_id, expected) for doc_id, _, expected in cases])
    )


def test_empty_input_returns_no_rows(spark):
    assert line_dedup_report(make_documents_df(spark, [])).count() == 0


def test_stored_corpus_dedup_matches_brute_force(spark, data_root):
    corpus_dir = str(data_root / "sf0.001")
    docs = read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    report_df = queries.deduplicated_lines(spark, corpus_dir)
    assert collect_sorted(report_df, "doc_id", "removed_lines") == brute_force(docs, 2)
    assert collect_sorted(report_df, "doc_id", "n_lines") == sorted(
        (doc_id, text.count("\n") + 1) for doc_id, text in docs
    )
    assert "Python" not in physical_plan(report_df)


def test_distinguishes_templated_lines_by_variable_content(spark):
    rng = Random(0)
    entry_ids = [str(rng.randrange(10 ** rng.randint(0, 11))) for _ in range(300)]
    entry_ids += [add_typos(rng, entry_id, 2, "0123") for entry_id in entry_ids[:100]]
    lines = [
        f"This is entry {entry_id} of the herd book, as kept by the society"
        for entry_id in entry_ids
    ]
    suffixes = [random_sentence(rng, 9)[:40] for _ in range(100)]
    lines += [
        f"{NOTICE}: {add_typos(rng, suffix, rng.randint(0, 3))}"
        for suffix in suffixes * 2
    ]
    docs = list(enumerate(rng.sample(lines, len(lines))))
    report_df = line_dedup_report(make_documents_df(spark, docs), tile_lines=8)
    assert collect_sorted(report_df, "doc_id", "removed_lines") == brute_force(docs, 2)


def test_distinguishes_frequent_templates_with_similar_values(spark):
    # The log lines are synthetic.
    rng = Random(0)
    days = rng.choices(["01-10", "01-17", "12-20", "12-28"], k=60)
    timestamps = [
        f"{day} {rng.randrange(24):02}:{rng.randrange(60):02}:{rng.randrange(60):02}"
        for day in days
    ]
    templates = [
        "Your order was shipped from our warehouse on",
        "The mail server was last restarted by cron at",
    ]
    docs = list(
        enumerate(
            f"{template} 2024-{timestamp}"
            for template in templates
            for timestamp in timestamps
        )
    )
    report_df = line_dedup_report(make_documents_df(spark, docs), tile_lines=2)
    assert collect_sorted(report_df, "doc_id", "removed_lines") == brute_force(docs, 2)


def test_edit_limit_scales_with_line_length(spark):
    # Spread the synthetic edits evenly so that they affect as many segments as possible.
    rng, lines = Random(0), []
    for length in (
        57,
        59,
        60,
        79,
        80,
        171,
        179,
        180,
        200,
        342,
        359,
        360,
        380,
        400,
        734,
        2000,
    ):
        for n_edits in (length // 20, length // 20 + 1):
            for replacement, n_replaced in (("😀", 1), ("é", 0), ("", 1)):
                for step in (1, -1):
                    line = edited = random_sentence(rng, length).replace(" ", "_")[
                        :length
                    ]
                    for pos in reversed(range(n_edits)):
                        pos = pos * length // (n_edits + 1) + 5
                        edited = edited[:pos] + replacement + edited[pos + n_replaced :]
                    lines += [
                        line[::step],
                        edited[::step],
                        add_typos(rng, edited, n_edits)[::step],
                    ]
    docs = list(enumerate(rng.sample(lines, len(lines))))
    assert collect_sorted(
        line_dedup_report(make_documents_df(spark, docs)), "doc_id", "removed_lines"
    ) == brute_force(docs, 2)


def test_removes_short_boilerplate_but_keeps_infrequent_repeats_and_blank_lines(spark):
    docs = [
        (doc_id, "Share\n\n\t\n" + ("Yes." if doc_id else "No."))
        for doc_id in range(10)
    ]
    report_df = line_dedup_report(make_documents_df(spark, docs))
    assert collect_sorted(report_df, "doc_id", "removed_lines") == [
        (doc_id, [0] if doc_id else []) for doc_id in range(10)
    ]


def test_merges_overlapping_groups_without_losing_candidate_pairs(spark):
    rng = Random(0)
    buckets = [set(rng.sample(range(100), 70)) for _ in range(60)] + [
        {0, 100 + i} for i in range(20)
    ]
    candidates_df = make_df(
        spark,
        "key bigint, hash bigint",
        [(key, line_id) for key, bucket in enumerate(buckets) for line_id in bucket],
    )
    lines_df = spark.range(120).selectExpr(
        "id AS hash", "id AS place", "'a line' AS line", "6 AS length"
    )
    groups = {}
    with Workspace(spark) as workspace:
        for key, line_id in collect_sorted(
            line_dedup._build_candidate_groups(candidates_df, lines_df, workspace),
            "key",
            "hash",
        ):
            groups.setdefault(key, set()).add(line_id)
    assert all(any(bucket <= group for group in groups.values()) for bucket in buckets)
    assert sum(len(group) ** 2 for group in groups.values()) < 3 * 100**2


def test_dedup_of_variants_near_threshold_matches_brute_force(spark):
    # The paragraph variants are synthetic.
    rng = Random(0)
    paragraph = random_sentence(rng, 90).replace(" ", "_")[:240]
    docs = [
        (doc_id, add_typos(rng, paragraph, rng.randint(6, 22) if doc_id else 30))
        for doc_id in range(70)
    ]
    expected = brute_force(docs, 2)
    assert 10 < sum(len(removed) for _, removed in expected) < 60
    assert (
        collect_sorted(
            line_dedup_report(make_documents_df(spark, docs), tile_lines=20),
            "doc_id",
            "removed_lines",
        )
        == expected
    )


def test_upper_bound_never_underestimates_and_edit_limit_check_is_exact(spark):
    rng = Random(0)
    texts = [random_sentence(rng, rng.randint(1, 120)) for _ in range(300)]
    texts += [
        "".join(rng.choices("abé😀", k=rng.randint(0, 9))) * 70 for _ in range(200)
    ]
    cases = [
        (a, add_typos(rng, a, rng.randint(0, 30)), rng.randint(0, 25)) for a in texts
    ]
    cases += [(a, a[:100] + a[190:] + "😀" * 90, 180) for a in texts[:50]]
    a, b, k = map(col, "abk")
    result_df = make_df(spark, "a string, b string, k int", cases).select(
        k,
        levenshtein(a, b),
        edit_distance_upper_bound(a, b, k).alias("bound"),
        within_edit_limit(a, b, k).alias("near"),
    )
    for edit_limit, distance, upper_bound, is_within_limit in collect_sorted(result_df):
        assert min(distance, edit_limit + 1) <= upper_bound <= edit_limit + 1
        assert is_within_limit == (distance <= edit_limit)


def test_upper_bound_is_tight_for_very_long_near_duplicate(spark):
    line = random_sentence(Random(0), 20_000)[:50_000]
    pair_df = make_df(
        spark,
        "a string, b string",
        [(line, "😀".join(line[pos : pos + 100] for pos in range(0, 50_000, 100)))],
    )
    assert collect_sorted(
        pair_df.select(
            edit_distance_upper_bound(col("a"), col("b"), lit(2_500)).alias("bound")
        )
    ) == [(499,)]


def test_lines_sharing_multiple_join_keys_are_compared_once(spark):
    buckets = {7: [0, 1, 2], 8: [1, 2, 3], 9: [0, 1, 2, 3]}
    members_df = make_df(
        spark,
        "key bigint, hash bigint",
        [(key, line_id) for key, bucket in buckets.items() for line_id in bucket],
    )
    members_df = line_dedup._with_lesser_keys(
        members_df.withColumn("place", col("hash"))
    )
    pairs_df = members_df.join(line_dedup._add_other_prefix(members_df), "key").filter(
        line_dedup._is_canonical_pair()
    )
    assert collect_sorted(pairs_df, "hash", "other_hash") == [
        (later, earlier) for later in range(4) for earlier in range(later)
    ]


def test_within_edit_limit_is_exact_at_the_boundary(spark):
    # The edits are synthetic.
    rng = Random(0)
    short_texts = [
        "".join(chars) for n in range(4) for chars in product("ab😀", repeat=n)
    ]
    cases = list(product(short_texts, repeat=2))
    for alphabet in ("ab", "abcd \x00", "aé\ufeff😀"):
        texts = [
            "".join(rng.choices(alphabet, k=n))
            for n in (*range(70), 127, 128, 255, 256, 511, 512) * 3
        ]
        cases += [
            (text, add_typos(rng, text, rng.randint(0, 12), alphabet)) for text in texts
        ]
        cases += [(text, add_typos(rng, text, 300, alphabet)) for text in texts[-20:]]
        cases += [(text, text[:40] + "z" * 70 + text[90:]) for text in texts[-6:]]
    a = col("a")
    b = col("b")
    distance = levenshtein("a", "b")
    edit_limits = array(greatest(distance - 1, lit(0)), distance, distance + 7)
    pairs_df = make_df(spark, "a string, b string", cases).withColumn(
        "k", explode(edit_limits)
    )
    result_df = pairs_df.select(
        within_edit_limit(a, b, col("k")).alias("near"), distance <= col("k")
    )
    assert set(collect_sorted(result_df)) == {(False, False), (True, True)}


def test_long_line_comparison_time_scales_with_edits_not_length(spark):
    # The edits are synthetic. Computing even half of the Levenshtein matrix for this pair takes minutes.
    line = "".join(Random(0).choices("abcdefgh ", k=400_000))
    edited = "#".join(line[pos : pos + 8_000] for pos in range(0, 400_000, 8_000))
    pairs_df = make_df(
        spark, "a string, b string, k int", [(line, edited, 48), (line, edited, 49)]
    )
    start_time = monotonic()
    actual = collect_sorted(
        pairs_df.select("k", within_edit_limit(*map(col, "abk")).alias("near"))
    )
    assert actual == [(48, False), (49, True)]
    assert monotonic() - start_time < 45
