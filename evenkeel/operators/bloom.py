"""A distributed Bloom filter stored as a DataFrame, so it can exceed the memory of a single machine.

The filter is split into blocks of eight 64-bit words, one row per block. A key hashes to one block and
sets one bit in each of its words, so building is a grouped bitwise OR and probing is a join on the block index.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    xxhash64,
)

_WORD_COLUMNS = [f"word_{i}" for i in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)

# Gives a false positive rate of about 1 in 250.
BITS_PER_KEY = 12


def build_bloom_filter(
    keys: DataFrame, column: str, bits_per_key: int = BITS_PER_KEY
) -> DataFrame:
    """Build a Bloom filter of the non-null values of ``column``, sized by their approximate distinct count."""
    non_null_keys = keys.filter(col(column).isNotNull())
    distinct_count = non_null_keys.agg(approx_count_distinct(column)).first()[0]
    num_blocks = distinct_count * bits_per_key // _BLOCK_BITS + 1
    word_aggs = [bit_or(_bit_mask(column, word)).alias(word) for word in _WORD_COLUMNS]
    grouped = non_null_keys.groupBy(
        _block_index(column, num_blocks).alias("block")
    ).agg(*word_aggs)
    return grouped.withColumn("blocks", lit(num_blocks).cast("long"))


def probe_bloom_filter(
    df: DataFrame, column: str, bloom: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` that is true for every key in the filter. False positives are possible."""
    first_row = bloom.select("blocks").first()
    probe_df = df.withColumn(
        "block", _block_index(column, first_row.blocks if first_row else 1)
    )
    all_set = reduce(
        and_,
        (col(word).bitwiseAND(_bit_mask(column, word)) != 0 for word in _WORD_COLUMNS),
    )
    return probe_df.join(bloom, "block", "left").select(
        *df.columns, coalesce(all_set, lit(False)).alias(output_col)
    )


def _block_index(column: str, num_blocks: int) -> Column:
    return pmod(xxhash64(column), lit(num_blocks))


def _bit_mask(column: str, word: str) -> Column:
    position = pmod(xxhash64(xxhash64(column), lit(word)), lit(64)).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), position)
