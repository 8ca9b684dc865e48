"""Fuzzy matching of strings at edit distance 1, without pairwise comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    left,
    length,
    lit,
    sequence,
    sha2,
    substr,
    when,
)

# Longer strings are processed in blocks of this many characters, with the remainder replaced by a digest.
_BLOCK = 512
_DIGEST_LENGTH = 64


def short_key(text: Column) -> Column:
    """Return a bounded-length key for ``text``: the text itself if shorter than a digest, otherwise its SHA-256."""
    return when(length(text) >= _DIGEST_LENGTH, sha2(text, 256)).otherwise(text)


def single_edit_edges(texts: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` connecting distinct ``text`` values that differ by one insertion or substitution.

    Each string is expanded into patterns with a wildcard replacing each character or inserted at each position.
    Strings that share a pattern are within one edit of each other, and their number is at most the alphabet size
    plus one. Each is linked to the minimum key for that pattern. Nodes are ``short_key`` values.
    """
    # The wildcard (``gap``) covers one character for a substitution, or none for an insertion.
    variants = texts.select(
        "text", short_key(col("text")).alias("a"), explode(lit([0, 1])).alias("covered")
    )
    block = col("block")
    gap_pos = col("gap")
    gap_width = col("covered")
    gaps = _explode_blocks(variants).withColumn(
        "gap", explode(sequence(lit(0), length(block) - gap_width))
    )
    prefix_and_suffix = left(block, gap_pos), substr(block, gap_pos + gap_width + 1)
    pattern = concat_ws(":", length("outside"), gap_pos, "outside", *prefix_and_suffix)
    patterns = gaps.select("a", short_key(pattern).alias("pattern"))
    edges = patterns.select(
        "a", F.min("a").over(Window.partitionBy("pattern")).alias("b")
    )
    return edges.filter("a != b").distinct()


def _explode_blocks(variants: DataFrame) -> DataFrame:
    """Return one row per ``block`` that can contain the wildcard, with a key for the text ``outside`` the block."""
    text = col("text")
    start = col("start")
    gap_width = col("covered")
    last_gap_pos = length(text) - gap_width
    width = gap_width + (_BLOCK - 1)
    block_starts = explode(sequence(lit(0), last_gap_pos, lit(_BLOCK)))
    remainder = concat_ws(
        ":", start, left(text, start), substr(text, start + width + 1)
    )
    return (
        variants.filter(last_gap_pos >= 0)
        .withColumn("start", block_starts)
        .select(
            "a",
            "covered",
            short_key(remainder).alias("outside"),
            text.substr(start + 1, width).alias("block"),
        )
    )
