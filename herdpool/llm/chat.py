"""Format conversations as training windows that fit a token budget.

Each turn is formatted as ``<turn>role<text>content</turn>`` plus a newline. Prefix sums of token counts determine
the window boundaries, which never split a turn. A window contains the system turn, a few repeated history turns and
then new turns. The loss mask covers only new assistant messages, so each is a training target exactly once.

Conversations are split into sections of ``SECTION_TURNS`` turns that are windowed in parallel, each with the system
turn and its preceding history. A task therefore holds at most one section of any conversation at a time.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import accumulate, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    get,
    inline,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from herdpool.llm.bpe import token_count
from herdpool.llm.expressions import let, text_or_empty
from herdpool.llm.ragged import split_batches_by_size
from herdpool.llm.tokenizer import WordTokenizer
from herdpool.operators.skew import with_preceding_aggregate

WINDOW_TOKENS = 2048
HISTORY_TURNS = 2
SECTION_TURNS = 128

_OPEN = "<turn>"
_BODY = "<text>"
_CLOSE = "</turn>\n"
# Escaping doubles each backslash and inserts one after the "<" of each delimiter or special token such as <|endoftext|>.
_ESCAPE_PATTERN = r"\\|<(?=/?turn>|text>|\|)"
_TURN_PATTERN = f"(?s){_OPEN}(.*?){_BODY}(.*?){_CLOSE}"
# Turn positions are computed in blocks of 2**8 turn values.
_TURN_BLOCK_BITS = 8
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_DIGESTS_PER_BATCH = 10_000


def format_conversations(
    turns_df: DataFrame,
    tokenizer: WordTokenizer,
    budget: int = WINDOW_TOKENS,
    history: int = HISTORY_TURNS,
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` as windows of at most ``budget`` tokens.

    Returns ``conv_id``; ``first_turn``, the zero-based position of the window's first new turn; ``n_repeated``, the
    number of context turns before it; ``text``; ``loss_spans``, the zero-based ``start`` and ``length`` of each target
    in code points; ``n_tokens``; and ``over_budget``. History is dropped as needed to fit a new turn. A turn too long
    to fit with the system turn is never truncated: it gets its own window, flagged ``over_budget``.

    A conversation's first turn is its system turn if the role is ``system``. Null roles and texts become empty
    strings. Rows are ordered by ``turn`` (nulls first), role and text; duplicate rows are kept as separate turns.
    Rows with a null ``conv_id`` form one conversation. Empty input produces no windows.
    """
    if not 0 <= history < section_turns:
        raise ValueError("history must be at least 0 and less than section_turns")
    sections_df = _split_into_sections(
        _add_turn_positions(turns_df), tokenizer, history, section_turns
    )

    @arrow_udf("array<struct<repeated: array<int>, new: array<int>>>")
    def plan_windows(
        token_counts: pa.Array, n_context: pa.Array, has_system: pa.Array
    ) -> pa.Array:
        rows = zip(
            token_counts.to_pylist(), n_context.to_pylist(), has_system.to_pylist()
        )
        window_type = pa.struct(
            {"repeated": pa.list_(pa.int32()), "new": pa.list_(pa.int32())}
        )
        return pa.array(
            [choose_windows(*row, budget, history) for row in rows],
            pa.list_(window_type),
        )

    n_context = size(
        F.filter(
            "turns", lambda turn: turn["position"] < col("section") * section_turns
        )
    )
    windows_df = sections_df.select(
        "conversation.conv_id",
        "turns",
        inline(plan_windows("turns.n_tokens", n_context, _is_system(col("turns")[0]))),
    ).select(
        "conv_id",
        size("repeated").alias("n_repeated"),
        transform(concat("repeated", "new"), lambda index: get("turns", index)).alias(
            "turns"
        ),
    )
    n_tokens = aggregate(
        "turns.n_tokens", lit(0).cast("bigint"), lambda acc, n: acc + n
    )
    return windows_df.select(
        "conv_id",
        get("turns", col("n_repeated"))["position"].alias("first_turn"),
        "n_repeated",
        array_join("turns.written", "").alias("text"),
        _loss_spans(col("turns"), col("n_repeated")).alias("loss_spans"),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget).alias("over_budget"),
    )


def parse_windows(windows_df: DataFrame) -> DataFrame:
    """Extract and unescape each window's new ``turns`` (``role``, ``text``) and the ``loss_text`` in its loss spans."""
    roles, texts = (
        regexp_extract_all("text", lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    turns = zip_with(
        roles,
        texts,
        lambda role, text: struct(
            unescape_control_strings(role).alias("role"),
            unescape_control_strings(text).alias("text"),
        ),
    )
    targets = transform(
        "loss_spans",
        lambda span: unescape_control_strings(
            substr("text", span["start"] + 1, span["length"])
        ),
    )
    return windows_df.select(
        "conv_id",
        "first_turn",
        F.filter(turns, lambda _, index: index >= col("n_repeated")).alias("turns"),
        array_join(targets, "").alias("loss_text"),
        F.length("text").alias("formatted_chars"),
    )


def compute_conversation_digests(windows_df: DataFrame) -> DataFrame:
    """Compute audit counts and digests for each ``conv_id`` from the output of :func:`parse_windows`.

    ``turns_sha256`` hashes each turn's role and text, each followed by a line feed. ``loss_sha256`` hashes all text
    in the loss spans. Partial SHA-256 digests cannot be merged, so a conversation's windows stream through one task
    in order. Only the running digests are kept in memory.
    """
    transcript = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return (
        parse_windows(windows_df)
        .select(
            col("conv_id").cast("bigint"),
            "first_turn",
            size("turns").alias("n_turns"),
            array_join(transcript, "").alias("transcript"),
            "loss_text",
            "formatted_chars",
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
        .mapInArrow(_digest_conversations, from_arrow_schema(_DIGEST_SCHEMA))
    )


def escape_control_strings(text: Column) -> Column:
    """Escape turn delimiters, special tokens and backslashes by inserting a backslash."""
    return regexp_replace(text, _ESCAPE_PATTERN, r"$0\\")


def unescape_control_strings(text: Column) -> Column:
    """Remove the escaping added by :func:`escape_control_strings`."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def choose_windows(
    token_counts: Sequence[int],
    n_context: int,
    has_system: bool,
    budget: int,
    history: int,
) -> list[tuple[list[int], list[int]]]:
    """Return the repeated and new turn indices of each window. The first ``n_context`` turns are context only."""
    prefix_sums = [0, *accumulate(token_counts)]
    windows, start = [], n_context
    while start < len(token_counts):
        n_system = int(has_system and start > 0)
        remaining_budget = budget - prefix_sums[n_system]
        history_start = bisect_left(
            prefix_sums,
            prefix_sums[start + 1] - remaining_budget,
            max(start - history, n_system),
            start,
        )
        end = max(
            bisect_right(prefix_sums, prefix_sums[history_start] + remaining_budget)
            - 1,
            start + 1,
        )
        windows.append(
            ([*range(n_system), *range(history_start, start)], [*range(start, end)])
        )
        start = end
    return windows


def _add_turn_positions(turns_df: DataFrame) -> DataFrame:
    """Add each turn's zero-based ``position``. ``conv_id`` is wrapped in a struct to make a null-safe join key."""
    df = turns_df.select(
        struct("conv_id").alias("conversation"),
        col("turn").cast("bigint"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    block = shiftright("turn", _TURN_BLOCK_BITS)
    df = with_preceding_aggregate(
        df, "position", F.sum, lit(1), ["conversation"], ["turn", "role", "text"], block
    )
    return df.select(
        "conversation", coalesce("position", lit(0)).alias("position"), "role", "text"
    )


def _is_system(turn: Column | DataFrame) -> Column:
    return (turn["position"] == 0) & (turn["role"] == "system")


def _split_into_sections(
    turns_df: DataFrame, tokenizer: WordTokenizer, history: int, section_turns: int
) -> DataFrame:
    """Collect each section's ``turns`` in order, prefixed with the system turn and history from earlier sections."""
    position = col("position")
    section, last_section = (
        floor((position + offset) / section_turns) for offset in (0, history)
    )
    later_sections_df = turns_df.where(
        (position > 0) & (position % section_turns == 0)
    ).select("conversation", section.alias("section"))
    section_turns_df = turns_df.withColumn(
        "section", explode(sequence(section, last_section))
    ).unionByName(
        later_sections_df.join(turns_df.where(_is_system(turns_df)), "conversation")
    )
    formatted = concat(
        lit(_OPEN),
        escape_control_strings(col("role")),
        lit(_BODY),
        escape_control_strings(col("text")),
        lit(_CLOSE),
    )
    turn = struct(
        "position",
        "role",
        formatted.alias("written"),
        token_count(formatted, tokenizer).alias("n_tokens"),
    )
    return (
        section_turns_df.select("conversation", "section", turn.alias("turn"))
        .groupBy("conversation", "section")
        .agg(sort_array(collect_list("turn")).alias("turns"))
    )


def _loss_spans(turns: Column, n_repeated: Column) -> Column:
    header_length = len(f"{_OPEN}assistant{_BODY}")

    def build_span(lengths: Column, role: Column, index: Column) -> Column:
        start = aggregate(
            F.slice(lengths, 1, index), lit(header_length), lambda acc, n: acc + n
        )
        length = get(lengths, index) - header_length - len(_CLOSE)
        is_target = (index >= n_repeated) & (role == "assistant")
        return when(is_target, struct(start.alias("start"), length.alias("length")))

    return let(
        transform(turns["written"], lambda formatted: F.length(formatted)),
        lambda lengths: array_compact(
            transform(
                turns["role"], lambda role, index: build_span(lengths, role, index)
            )
        ),
    )


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    windows = (
        window
        for batch in split_batches_by_size(batches, "transcript")
        for window in batch.to_pylist()
    )
    digests = (
        _digest_conversation(conv_id, group)
        for conv_id, group in groupby(windows, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, _DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, windows: Iterable[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for window in windows:
        turns_hash.update(window["transcript"].encode())
        loss_hash.update(window["loss_text"].encode())
        counts["n_turns"] += window["n_turns"]
        counts["loss_chars"] += len(window["loss_text"])
        counts["formatted_chars"] += window["formatted_chars"]
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }
