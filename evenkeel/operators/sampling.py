"""Deterministic sampling that depends only on the data and a seed, not on row order or partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    isnull,
    least,
    lit,
    log,
    log2,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from evenkeel.operators.joins import equi_join
from evenkeel.operators.ordered import top_k
from evenkeel.operators.sieve import may_match
from evenkeel.operators.sizing import is_broadcastable
from evenkeel.storage.scratch import materialize


def stratified_sample(
    df: DataFrame, stratum: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows per stratum without replacement, and add the stratum's row count as ``stratum_rows``.

    Each row gets an exponentially distributed sort key from a hash of its content, and the smallest keys are
    selected. Duplicate rows are separate candidates but need not all be enumerated: the smallest keys among
    ``n`` duplicates are cumulative sums of exponential spacings with rates ``n``, ``n - 1``, and so on.
    """
    columns = df.columns
    candidates = (
        df
        if is_broadcastable(df)
        else _prefilter_candidates(df := materialize(df), stratum, size, seed)
    )
    distinct = candidates.groupBy(*columns).agg(count("*").alias("_copies"))
    max_copy_no = least(col("_copies"), lit(size)) - 1
    copies = distinct.withColumn("_copy_no", explode(sequence(lit(0), max_copy_no)))

    spacing = _exponential_sort_key(columns, col("_copy_no"), seed) / (
        col("_copies") - col("_copy_no")
    )
    keyed = copies.withColumn(
        "_arrival",
        F.sum(spacing).over(Window.partitionBy(*columns).orderBy("_copy_no")),
    )

    sampled = top_k(keyed, [stratum], ["_arrival", *columns], size).select(*columns)
    stratum_sizes = df.groupBy(stratum).agg(count("*").alias("stratum_rows"))
    return equi_join(sampled, stratum_sizes, [stratum], null_safe=True)


def _exponential_sort_key(columns: Sequence[str], copy_no: Column, seed: int) -> Column:
    random_bits = xxhash64(
        lit(seed), copy_no.cast("long"), *columns, *map(isnull, columns)
    )
    return -log((shiftrightunsigned(random_bits, 12) + 0.5) / 2**52)


def _prefilter_candidates(
    df: DataFrame, stratum: str, size: int, seed: int
) -> DataFrame:
    """Drop unique rows whose sort key cannot be among the ``size`` smallest in their stratum.

    Sort keys are counted in a histogram of about sixty power-of-two buckets, so no rows need to be sorted.
    """
    hashed = df.withColumn("_content", xxhash64(*df.columns))
    maybe_duplicate = may_match(
        materialize(
            hashed.groupBy("_content").count().filter("count > 1").select("_content")
        )
    )
    bucketed = hashed.withColumn(
        "_octave", floor(log2(_exponential_sort_key(df.columns, lit(0), seed)))
    )
    counts = (
        bucketed.filter(~maybe_duplicate)
        .groupBy(stratum, "_octave")
        .agg(count("*").alias("_rows"))
    )
    cumulative = counts.withColumn(
        "_reached", F.sum("_rows").over(Window.partitionBy(stratum).orderBy("_octave"))
    )
    candidate_buckets = cumulative.filter(col("_reached") - col("_rows") < size).select(
        stratum, "_octave"
    )
    return bucketed.filter(
        maybe_duplicate | may_match(materialize(candidate_buckets))
    ).select(*df.columns)
