"""A Bloom filter stored as a table, so that it can grow beyond the memory of a single machine.

All bits of a key lie in one 64-bit word (Putze et al., "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007). Building takes one aggregation and probing takes one join, which Spark runs as a
broadcast join while the table is small. The false positive rate is about 0.4 percent.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_WORD = 4
BITS_PER_KEY = 6


def build_filter(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a Bloom filter on `columns`, with the `bits` of each `word` and the total `words`."""
    num_words = math.ceil(df.count() / KEYS_PER_WORD) or 1
    word_index, mask = _get_word_and_mask(columns, num_words)
    bloom = df.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits"))
    return bloom.withColumn(
        "words", F.lit(num_words).cast("bigint")
    ).sortWithinPartitions("word")


def probe_filter(
    df: DataFrame, columns: Sequence[str], bloom: DataFrame, output_col: str
) -> DataFrame:
    """Add the boolean `output_col`, which is false only if a row's key is not in the filter."""
    first_row = bloom.select("words").first()
    word_index, mask = _get_word_and_mask(columns, first_row.words if first_row else 1)
    joined = df.withColumns({"word": word_index, "mask": mask}).join(
        bloom, "word", "left"
    )
    might_contain = F.col("bits").bitwiseAND(F.col("mask")).eqNullSafe(F.col("mask"))
    return joined.select(*df.columns, might_contain.alias(output_col))


def _get_word_and_mask(columns: Sequence[str], num_words: int) -> tuple[Column, Column]:
    """Return a key's word index and its bit mask within that word."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    key = [*columns, *(F.col(name).isNull() for name in columns)]
    key_hash = F.xxhash64(*key)
    offset_hash = F.xxhash64(key_hash)
    bit_offsets = (
        F.shiftright(offset_hash, 6 * i).bitwiseAND(63) for i in range(BITS_PER_KEY)
    )
    one = F.lit(1).cast("bigint")
    bits = (
        F.call_function("shiftleft", one, offset.cast("int")) for offset in bit_offsets
    )
    return F.pmod(key_hash, F.lit(num_words)), reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )
