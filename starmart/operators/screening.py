"""A Bloom filter for key sets too large to broadcast, used to avoid shuffling most non-matching rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.skew import max_broadcast_bytes
from starmart.runtime import materialize

# Together these give a false positive rate of about 0.5%.
_BLOOM_KEYS_PER_WORD = 4
_BLOOM_BITS_PER_KEY = 5
# Size of a 64-bit word and its index in a broadcast table.
_BLOOM_WORD_BYTES = 32


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key_count: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into possible matches for `keys` and definite non-matches.

    The key columns must have the same types in both DataFrames, and matching is null-safe. Possible matches
    still need an exact join. The filter is capped at the broadcast size limit, so exceeding its capacity
    raises the false positive rate. Pass `key_count`, if known, to avoid an extra scan of `keys`.
    """
    key_count = keys.count() if key_count is None else key_count
    num_words = max(
        1,
        min(
            key_count // _BLOOM_KEYS_PER_WORD,
            max_broadcast_bytes(keys) // _BLOOM_WORD_BYTES,
        ),
    )

    def hash_to_positions(input_df: DataFrame) -> tuple[Column, list[Column]]:
        key_hash = F.xxhash64(*(input_df[f"`{name}`"] for name in keys.columns))
        bits = [
            F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BLOOM_BITS_PER_KEY)
        ]
        return F.shiftrightunsigned(key_hash, 32) % num_words, bits

    word_index, bits = hash_to_positions(keys)
    mask = F.lit(0)
    for bit in bits:
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    bloom_filter = F.broadcast(
        materialize(
            keys.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("mask"))
        )
    )

    word_index, bits = hash_to_positions(df)
    may_match = [
        bloom_filter["word"] == word_index,
        *(F.getbit(bloom_filter["mask"], bit) == 1 for bit in bits),
    ]
    return df.join(bloom_filter, may_match, "semi"), df.join(
        bloom_filter, may_match, "anti"
    )
