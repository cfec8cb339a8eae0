"""Prefilter the wide side of a join with a Bloom filter to reduce shuffle size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the filter. This caps the broadcast row count regardless of the number of keys.
BLOOM_FILTER_WORDS = 1 << 20


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Keep rows whose `join_key` may be in `keys_df`, using a Bloom filter with two bits in one word per key.

    Follow with an exact join to remove false positives. Beyond tens of millions of keys, most rows pass the filter.
    """
    key_hash = F.xxhash64(join_key)
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(BLOOM_FILTER_WORDS))
    mask = F.expr(
        f"shiftleft(1L, int(xxhash64({join_key}) & 63)) | shiftleft(1L, int((xxhash64({join_key}) >> 6) & 63))"
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")
