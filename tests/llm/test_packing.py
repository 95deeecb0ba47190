import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from herdpool.llm import queries
from herdpool.llm.packing import assemble_sequences, balance_sequences, pack_documents
from tests.llm.corpus import make_documents_df, random_sentence, read_stored_rows


def contiguous_lengths(spans) -> Counter:
    """Return the total length per key of ``(key, start, length)`` spans, asserting that they are contiguous from 0."""
    totals = Counter()
    for key, start, length in sorted(spans):
        assert start == totals[key] and length > 0
        totals[key] += length
    return totals


@given(st.lists(st.integers(1, 40), max_size=40))
def test_every_token_is_placed_once_in_the_fewest_sequences(lengths):
    placements = balance_sequences(lengths, 16)
    assert contiguous_lengths((p.item, p.start, p.length) for p in placements) == dict(
        enumerate(lengths)
    )
    sequence_lengths = contiguous_lengths(
        (p.sequence, p.offset, p.length) for p in placements
    )
    assert (
        len(sequence_lengths) == -(-sum(lengths) // 16)
        and max(sequence_lengths.values(), default=0) <= 16
    )


def test_balancing_prefers_lowest_cost_over_fewest_tokens():
    # With attention, two pieces of 5 cost less than one of 9; without, they cost more.
    assert [
        p.sequence for p in balance_sequences([9, 5, 5, 2], 16, attention_parity=1)
    ] == [0, 1, 1, 1]
    assert [
        p.sequence for p in balance_sequences([9, 5, 5, 2], 16, attention_parity=1e9)
    ] == [0, 1, 1, 0]


def test_piece_is_split_only_if_it_fits_in_no_sequence():
    assert [(p.item, p.length) for p in balance_sequences([6, 6, 4], 8)] == [
        (0, 6),
        (1, 6),
        (2, 2),
        (2, 2),
    ]
    assert [
        (p.length, p.sequence)
        for p in balance_sequences([9, 4, 4, 4, 4], 14, attention_parity=1)
    ][-1] == (4, 0)


def test_packing_preserves_all_corpus_tokens(spark, data_dir, library):
    docs = read_stored_rows(data_dir, "documents", "doc_id", "text")
    ids = {
        doc_id: np.array(
            [*library.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for doc_id, text in docs
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert contiguous_lengths((p.doc_id, p.start, p.length) for p in pieces) == {
        doc_id: len(tokens) for doc_id, tokens in ids.items()
    }
    assert all(
        p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length])
        for p in pieces
    )
    assert all(p.doc_tokens == len(ids[p.doc_id]) for p in pieces)
    sequence_lengths = contiguous_lengths(
        (p.sequence_id, p.offset, p.length) for p in pieces
    )
    assert (
        max(sequence_lengths.values()) == 2048
        and len(sequence_lengths) * 2048 - sequence_lengths.total() < 2048
    )


@pytest.mark.parametrize("max_tasks", [1, 100])
def test_packs_edge_case_rows_across_multiple_pools(
    spark, tokenizer, library, max_tasks
):
    input_rows = [
        (None, "cow"),
        (1, None),
        (2, ""),
        (3, random_sentence(Random(0), 900)),
        *[(4, "the same row")] * 90,
    ]
    docs_df = make_documents_df(spark, input_rows)
    pieces = pack_documents(
        docs_df, tokenizer, capacity=32, pool_bytes=3000, max_tasks=max_tasks
    ).collect()
    expected = [
        (doc_id, pos_token)
        for doc_id, text in input_rows
        for pos_token in enumerate([*library.encode(text or "").ids, 1])
    ]
    actual = [
        (p.doc_id, pos_token)
        for p in pieces
        for pos_token in enumerate(np.frombuffer(p.ids, "<u4").tolist(), p.start)
    ]
    assert Counter(actual) == Counter(expected)
    sequence_lengths = contiguous_lengths(
        (p.sequence_id, p.offset, p.length) for p in pieces
    )
    assert (
        max(sequence_lengths.values()) <= 32
        and len(sequence_lengths) * 32 - len(expected) < 5 * 32
    )
    assert pack_documents(make_documents_df(spark, []), tokenizer).count() == 0


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(
    spark, tokenizer, library
):
    cow_id = library.token_to_id("cow</w>")
    for text, expected in (
        ("cow cow", [cow_id, cow_id, 1, 1]),
        ("cow", [cow_id, 1, 1, 9, 9, 9, 9, 9]),
    ):
        pieces_df = pack_documents(
            make_documents_df(spark, [(1, text), (2, "")]), tokenizer, capacity=8
        )
        (sequence,) = assemble_sequences(pieces_df, capacity=8, pad_id=9).collect()
        assert np.frombuffer(sequence.ids, "<u4").tolist() == expected
        assert sequence.lengths == [len(text.split()) + 1, 1]
