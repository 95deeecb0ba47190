"""Batch tokenization with a pretrained BPE tokenizer that uses an end-of-word suffix."""

import heapq
import json
import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from herdpool.llm.ragged import (
    expand,
    flatten_bytes,
    group_into_lists,
    list_offsets,
    lengths_to_offsets,
    split_on_whitespace,
)
from herdpool.llm.transducer import Transducer

DEFAULT_FILE = "word_bpe_49k.json"

# Words longer than this are merged one at a time with a heap, and are never added to a lexicon.
LONG_WORD_BYTES = 48

# Settings a tokenizer file must declare for its pre-tokenization to match this module's.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]

# Outside Latin, Cyrillic, general punctuation, kana, common Han and Hangul, Python and the tokenizers library may
# disagree on composition, case or character classes. Fall back to the library's Unicode tables for those characters.
_UNUSUAL_CHARACTER_PATTERN = (
    r"[^\x{21}-\x{7E}\x{A1}-\x{2FF}\x{400}-\x{481}\x{2010}-\x{2027}\x{3001}-\x{3029}"
    r"\x{3041}-\x{3096}\x{30A1}-\x{30FF}\x{4E00}-\x{9FA5}\x{AC00}-\x{D7A3}\x{FF01}-\x{FF5E}]"
)

# The byte-level alphabet: visible Latin-1 bytes map to themselves, and the rest map to code points from U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = {byte: byte for byte in _VISIBLE_BYTES} | dict(
    enumerate(sorted({*range(256)} - {*_VISIBLE_BYTES}), start=0x100)
)


def default_tokenizer_file() -> str:
    """Return the path of the default tokenizer file, using the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to the folder with {DEFAULT_FILE}."
        )
    return str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


class WordTokenizer:
    """Matches the tokenizers library's encoding and decoding, without adding special tokens, truncating or padding.

    Each distinct word in a batch is encoded once. Special tokens already in a text are mapped to their ids.
    """

    def __init__(self, path: str | None = None):
        content = Path(path or default_tokenizer_file()).read_text(encoding="utf-8")
        spec = json.loads(content)
        hf_tokenizer = Tokenizer.from_str(content)
        _validate_spec(spec)
        vocabulary = spec["model"]["vocab"]
        word_suffix = spec["model"]["end_of_word_suffix"]
        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._tokens = pa.array(
            map(hf_tokenizer.id_to_token, range(hf_tokenizer.get_vocab_size())),
            pa.string(),
        )

        alphabet = [
            chr(code_point)
            for code_point in sorted(_CODE_POINT_TO_BYTE, key=_CODE_POINT_TO_BYTE.get)
        ]
        self._inner_ids = np.array([vocabulary[char] for char in alphabet])
        self._final_ids = np.array(
            [vocabulary[char + word_suffix] for char in alphabet]
        )
        merges = spec["model"]["merges"]
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges]
        )
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in merges]
        )

    def encode(
        self, texts: pa.Array, lexicon: Transducer | None = None
    ) -> pa.ListArray:
        """Return each text's token ids. Lexicon misses fall back to BPE, so the lexicon never affects the result."""
        chunks_by_text, chunks = split_on_whitespace(texts)
        words_by_chunk, words = self._split_words(chunks)
        return expand(
            chunks_by_text, expand(words_by_chunk, self.encode_words(words, lexicon))
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each id list to space-separated tokens, including special tokens. Null and unknown ids are skipped."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_valid = (flat_ids >= 0) & (flat_ids < len(self._tokens))
        offsets = lengths_to_offsets(is_valid)[
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ]
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._tokens.take(flat_ids[is_valid])),
            " ",
        )

    def count_words(self, texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
        """Return the distinct normalized words in the texts and their counts."""
        chunks_by_text, chunks = split_on_whitespace(texts)
        words_by_chunk, words = self._split_words(chunks)
        chunk_counts = np.bincount(
            chunks_by_text.flatten().to_numpy(), minlength=len(chunks)
        )
        weights = np.repeat(chunk_counts, np.diff(list_offsets(words_by_chunk)))
        return words, np.bincount(
            words_by_chunk.flatten().to_numpy(), weights, len(words)
        ).astype(np.int64)

    def encode_words(
        self, words: pa.StringArray, lexicon: Transducer | None = None
    ) -> pa.ListArray:
        """Return the token ids of each normalized word."""
        is_pending = np.ones(len(words), bool)
        rows = []
        ids = []
        if lexicon:
            is_known, lexicon_ids = lexicon.translate(words)
            is_pending = ~is_known
            rows = [np.flatnonzero(is_known)]
            ids = [lexicon_ids.filter(is_known)]
        strategies = (
            (
                np.asarray(pc.is_in(words, pa.array(self._special_ids, pa.string()))),
                self._encode_special,
            ),
            (pc.binary_length(words).to_numpy() > LONG_WORD_BYTES, self._merge_each),
            (True, self._merge_together),
        )
        for mask, encode in strategies:
            rows.append(np.flatnonzero(is_pending & mask))
            ids.append(encode(words.take(rows[-1])))
            is_pending[rows[-1]] = False
        return pa.concat_arrays(ids).take(
            np.argsort(np.concatenate(rows), kind="stable")
        )

    def _split_words(
        self, chunks: pa.StringArray
    ) -> tuple[pa.ListArray, pa.StringArray]:
        """Normalize and pre-tokenize chunks. Return each chunk's word indices and the distinct words."""
        needs_fallback = pc.match_substring_regex(chunks, _UNUSUAL_CHARACTER_PATTERN)
        for token in self._special_ids:
            needs_fallback = pc.or_(needs_fallback, pc.match_substring(chunks, token))
        # Arrow's case mapping is one-to-one, but U+0130 lowercases to two code points.
        lowered = pc.utf8_lower(pc.replace_substring(chunks, "\u0130", "i\u0307"))
        spaced = pc.ascii_rtrim_whitespace(
            pc.replace_substring_regex(lowered, _WORD_PATTERN, r"\0 ")
        )
        fallbacks = [
            " ".join(self._split_unusual(chunk))
            for chunk in chunks.filter(needs_fallback).to_pylist()
        ]
        return split_on_whitespace(
            pc.replace_with_mask(
                spaced, needs_fallback, pa.array(fallbacks, pa.string())
            )
        )

    def _split_unusual(self, chunk: str) -> list[str]:
        special_tokens = [token for token in self._special_ids if token in chunk]
        words = []
        for part in (
            regex.split(r"(\L<special>)", chunk, special=special_tokens)
            if special_tokens
            else [chunk]
        ):
            if part in self._special_ids:
                words.append(part)
            else:
                pieces = self._pre_tokenizer.pre_tokenize_str(
                    self._normalizer.normalize_str(part)
                )
                words += [
                    piece.translate(_CODE_POINT_TO_BYTE).encode("latin-1").decode()
                    for piece, _ in pieces
                ]
        return words

    def _encode_special(self, words: pa.StringArray) -> pa.ListArray:
        return pa.array(
            [[self._special_ids[word]] for word in words.to_pylist()],
            pa.list_(pa.int32()),
        )

    def _byte_ids(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(words)
        ids = self._inner_ids[data]
        ids[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        return ids, offsets

    def _merge_together(self, words: pa.StringArray) -> pa.ListArray:
        """Apply vectorized BPE: each iteration merges every word's leftmost lowest-rank pair, until none remain."""
        ids, offsets = self._byte_ids(words)
        active = np.arange(len(words))
        lengths = np.diff(offsets)
        no_merge_rank = len(self._pairs)
        word_indices, results = [active[:0]], [ids[:0]]
        while len(active):
            offsets = lengths_to_offsets(lengths)
            ranks = np.append(self._pairs.get_indexer(ids[:-1] << 32 | ids[1:]), -1)
            ranks[offsets[1:] - 1] = -1
            ranks[ranks < 0] = no_merge_rank
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 < no_merge_rank
            keep_mask = np.repeat(can_merge, lengths)
            word_indices.append(np.repeat(active[~can_merge], lengths[~can_merge]))
            results.append(ids[~keep_mask])
            left = best_pairs[can_merge] & 0xFFFFFFFF
            ids[left], keep_mask[left + 1] = self._merged_ids[ranks[left]], False
            ids = ids[keep_mask]
            active = active[can_merge]
            lengths = lengths[can_merge] - 1
        return group_into_lists(
            np.concatenate(word_indices),
            np.concatenate(results).astype(np.int32),
            len(words),
        )

    def _merge_each(self, words: pa.StringArray) -> pa.ListArray:
        ids, offsets = self._byte_ids(words)
        ranks = (
            {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
            if len(words)
            else {}
        )
        merged = [
            self._merge_by_heap(ids[start:end].tolist(), ranks)
            for start, end in zip(offsets, offsets[1:])
        ]
        return pa.array(merged, pa.list_(pa.int32()))

    def _merge_by_heap(self, ids: list[int], ranks: dict[int, int]) -> list[int]:
        """Apply BPE to one word in O(n log n) with a heap and a linked list; -1 marks the end and removed tokens."""
        ids.append(-1)
        prev_index = list(range(-1, len(ids)))
        next_index = list(range(1, len(ids) + 1))

        def get_pair_rank(left: int) -> int | None:
            return (
                ranks.get(ids[left] << 32 | ids[next_index[left]])
                if ids[left] >= 0
                else None
            )

        heap = sorted(
            (rank, left)
            for left in range(len(ids))
            if (rank := get_pair_rank(left)) is not None
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if get_pair_rank(left) != rank:
                continue
            right = next_index[left]
            ids[left], ids[right] = int(self._merged_ids[rank]), -1
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            for neighbor in (prev_index[left], left):
                if (rank := get_pair_rank(neighbor)) is not None:
                    heapq.heappush(heap, (rank, neighbor))
        return [token for token in ids if token >= 0]


def _validate_spec(spec: dict) -> None:
    normalizers = [
        step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])
    ]
    patterns = [
        step.get("pattern")
        for step in (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    ]
    if (
        not spec["model"].get("end_of_word_suffix")
        or spec["decoder"]
        or normalizers != _NORMALIZERS
        or patterns != [{"Regex": _WORD_PATTERN}, None]
    ):
        raise ValueError(
            f"Only lower-casing BPE tokenizers with word ends, like {DEFAULT_FILE}, are supported."
        )
