"""Convert batches of texts to sets of hashed word shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from herdpool.llm.ragged import list_offsets, split_on_whitespace

# Fibonacci hashing constant: the odd integer nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``n_words`` words as 64-bit hashes in ascending order.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``n_words`` words
    produces one shingle, and a text with no words produces an empty set.
    """
    words_by_text, words = split_on_whitespace(pc.ascii_lower(texts))
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words)
    )
    hashes = hashes[words_by_text.flatten().to_numpy()]
    offsets = list_offsets(words_by_text).tolist()
    ngram_hashes = hash_ngrams(hashes, n_words)
    sets = []
    for start, end in zip(offsets, offsets[1:]):
        if end - start < n_words:
            sets.append(hash_ngrams(hashes[start:end], max(1, end - start)))
        else:
            shingles = np.sort(ngram_hashes[start : end - n_words + 1])
            sets.append(
                shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]
            )
    return sets


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return one hash for each sliding window of ``length`` consecutive values."""
    ngram_hashes = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for shift in range(length):
        ngram_hashes += hashes[shift : shift + len(ngram_hashes)]
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes ^= ngram_hashes >> np.uint64(32)
    return ngram_hashes
