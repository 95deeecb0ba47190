"""Broadcast prefilters that avoid shuffling text when only a few rows will match a join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    get,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

# Maximum bitmap size in 64-bit words, regardless of the number of keys.
BITMAP_WORDS = 1 << 20
# Maximum number of Bloom filter blocks, and words per block (about 30 MB in total).
BLOOM_BLOCKS, _BLOCK_WORDS = 100_000, 32


def bitmap_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` may be in ``keys_df``, without shuffling ``df``.

    All matching rows are kept, but false positives are possible, so an exact join must follow.

    Each key in ``keys_df`` sets one bit in a bounded-size broadcast bitmap. The false positive rate is about 10% at
    seven million keys and approaches 100% with many more.
    """
    word_idx = pmod(shiftright(xxhash64(key), 6), lit(BITMAP_WORDS))
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(xxhash64(key), lit(64)).cast("int")
    )
    bitmap = keys_df.groupBy(word_idx.alias("_word")).agg(bit_or(mask).alias("_bits"))
    is_set = (word_idx == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0)
    return df.join(broadcast(bitmap), is_set, "left_semi")


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter like :func:`bitmap_prefilter`, using a blocked Bloom filter to support many more keys.

    Keys must already be 64-bit hashes. Each key sets three bits in one word. The words are broadcast in blocks,
    which takes a quarter of the memory.
    """
    key_hash = col(key)
    block_idx = pmod(shiftright(key_hash, 32), lit(BLOOM_BLOCKS))
    word_idx = key_hash.bitwiseAND(_BLOCK_WORDS - 1).cast("int")
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (8, 14, 20)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    words = (
        bit_or(when(word_idx == i, mask).otherwise(0)) for i in range(_BLOCK_WORDS)
    )
    # Each task sees few keys per block, so shuffling raw keys is cheaper than shuffling partially aggregated blocks.
    blocks = (
        keys_df.select(key, block_idx.alias("_block"))
        .repartition("_block")
        .groupBy("_block")
    )
    bloom = blocks.agg(array(*words).alias("_words"))
    is_set = (block_idx == col("_block")) & (
        bitwise_not(get("_words", word_idx)).bitwiseAND(mask) == 0
    )
    return df.join(broadcast(bloom), is_set, "left_semi")
