from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from herdpool.llm import long_lines
from herdpool.session import settings
from herdpool.storage.scratch import Workspace
from tests.llm.corpus import random_sentence
from tests.support import make_df, physical_plan, collect_sorted


class PlanRecordingWorkspace(Workspace):
    plans = ""

    def keep(self, df, partition_by=()):
        self.plans += physical_plan(df)
        return super().keep(df, partition_by)


@pytest.fixture(scope="module")
def twins(spark):
    """Create near-duplicate pairs in which lines 2i and 2i + 1 differ by the maximum allowed number of edits.

    One segment is left intact, and each of the others gets one synthetic edit.
    """
    rng, lines = Random(0), []
    for length in (60, 80, 179, 180, 185, 227, 320, 340, 360, 375, 660, 725, 1450):
        k, segment_size = length // 20, 18 if length >= 180 else 15
        midpoints = [
            length - n // 2 * segment_size - 7 if n % 2 else n // 2 * segment_size + 7
            for n in range(k + 1)
        ]
        for intact_midpoint in midpoints:
            for replacement in ("", "😀"):
                line, edit_positions = random_sentence(rng, length)[:length], set(
                    midpoints
                ) - {intact_midpoint}
                lines += [
                    line,
                    "".join(
                        replacement if pos in edit_positions else char
                        for pos, char in enumerate(line)
                    ),
                ]
    return make_df(
        spark, "hash bigint, line string", list(enumerate(lines))
    ).withColumn("length", F.length("line"))


def test_segment_index_is_not_broadcast(spark, twins):
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), PlanRecordingWorkspace(spark) as workspace:
        long_lines.segment_join(twins, 5, workspace)
    assert "Join" in workspace.plans and "Broadcast" not in workspace.plans


@pytest.mark.parametrize("task_segments", [1_000_000, 1_500, 1])
def test_near_duplicates_share_a_key_for_any_task_segment_limit(
    spark, twins, monkeypatch, task_segments
):
    monkeypatch.setattr(long_lines, "TASK_SEGMENTS", task_segments)
    keys = defaultdict(set)
    with Workspace(spark) as workspace:
        for key, line_id in collect_sorted(
            long_lines.segment_join(twins, 5, workspace), "key", "hash"
        ):
            keys[line_id].add(key)
    assert [
        line_id
        for line_id in range(0, twins.count(), 2)
        if not keys[line_id] & keys[line_id + 1]
    ] == []


def test_task_assignment_respects_segment_limit():
    cell_sizes = Counter(
        {cell: cell * long_lines.TASK_SEGMENTS // 50 for cell in range(1, 60)}
    )
    task_loads = Counter()
    for cell, task in long_lines._assign_cells_to_tasks(cell_sizes, 2).items():
        task_loads[task] += cell_sizes[cell]
    assert task_loads.total() == cell_sizes.total()
    assert task_loads.pop(long_lines._PARTITION_BY_KEY) == sum(
        cell_sizes[cell] for cell in range(51, 60)
    )
    assert max(task_loads.values()) <= long_lines.TASK_SEGMENTS


def make_lines_df(spark, lines: list[str]):
    return make_df(
        spark, "hash bigint, line string", list(enumerate(lines))
    ).withColumn("length", F.length("line"))


def keys_by_line(spark, lines: list[str]) -> dict[int, set]:
    keys = defaultdict(set)
    with Workspace(spark) as workspace:
        for key, line_id in collect_sorted(
            long_lines.segment_join(make_lines_df(spark, lines), 5, workspace),
            "key",
            "hash",
        ):
            keys[line_id].add(key)
    return keys


def test_repetitive_text_does_not_match_at_every_offset(spark, monkeypatch):
    # The spam lines are synthetic.
    lines = [f"{i} {'buy now ' * 1000}{i}" for i in range(20)]
    hit_counts = []
    original_fn = long_lines._met
    monkeypatch.setattr(
        long_lines,
        "_met",
        lambda hits_df, percent: hit_counts.append(hits_df.count())
        or original_fn(hits_df, percent),
    )
    keys = keys_by_line(spark, lines)
    assert set.intersection(*(keys[line_id] for line_id in range(20)))
    assert sum(hit_counts) < sum(map(len, lines)) / 5


def test_near_duplicates_share_a_key_when_only_intact_segment_is_inside_repetitive_text(
    spark,
):
    # Make one synthetic edit in every segment except the one that starts 540 characters from an end.
    rng, lines = Random(0), []
    edit_positions = {
        1450 - n // 2 * 18 - 7 if n % 2 else n // 2 * 18 + 7 for n in range(73)
    } - {547}
    for period in (1, 2, 7, 18, 31, 32, 33):
        for step, alphabet in ((1, "=é-ñ+ß"), (-1, "коровы牛😀")):
            repeated = ("".join(rng.choices(alphabet, k=period)) * 500)[:500]
            line = (
                random_sentence(rng, 200)[:200]
                + repeated
                + random_sentence(rng, 750)[:750]
            )
            lines += [
                line[::step],
                "".join(
                    "#" if pos in edit_positions else char
                    for pos, char in enumerate(line)
                )[::step],
            ]
    keys = keys_by_line(spark, lines)
    assert [
        line_id
        for line_id in range(0, len(lines), 2)
        if not keys[line_id] & keys[line_id + 1]
    ] == []


def test_shared_substring_at_distant_offsets_produces_no_candidates(spark):
    rng = Random(0)
    shared, left, right = (
        "".join(rng.choices("абвгдежзик", k=n)) for n in (60, 1390, 1390)
    )
    assert (
        keys_by_line(
            spark,
            [left[:290] + shared + left[290:], right[:500] + shared + right[500:]],
        )
        == {}
    )


def test_segment_join_emits_one_key_per_pair_regardless_of_shared_segment_count(spark):
    # The edits are synthetic.
    rng = Random(0)
    originals = [
        "".join(rng.choices("abcdefghij", k=length)) for length in (100, 400, 3000)
    ]
    keys = keys_by_line(
        spark,
        [
            variant
            for line in originals
            for variant in (line, f"{line[:40]}#{line[40:]}")
        ],
    )
    assert [len(keys[line_id]) for line_id in range(6)] == [1] * 6
    assert [keys[line_id] for line_id in (0, 2, 4)] == [
        keys[line_id] for line_id in (1, 3, 5)
    ]
    assert len(set.union(*keys.values())) == 3
