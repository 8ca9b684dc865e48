"""Approximate distinct counts, percentiles and heavy hitters using fixed-size sketches."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    nullif,
    percentile_approx,
    spark_partition_id,
)

from evenkeel.schema import SUMMARY_KEY

ROLL_UPS = (
    ("ref_month", "department", "band"),
    ("ref_month",),
    ("department",),
    ("creditor_type",),
    (),
)
PERCENTILES = (10, 25, 50, 75, 90, 99)

# 2^14 registers: at most 16 kB per sketch, for a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Counters per potential heavy hitter. Keeps the count error below one sixth of the share threshold.
_COUNTERS_PER_VALUE = 32


def people_sketches(shares: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of person IDs per summary key. Unlike distinct counts, sketches are mergeable."""
    return shares.groupBy(*SUMMARY_KEY).agg(
        hll_sketch_agg("person_id", _HLL_PRECISION).alias("people_sketch")
    )


def estimate_people(
    sketches: DataFrame, grouping_sets: Sequence[Sequence[str]] = ROLL_UPS
) -> DataFrame:
    """Estimate distinct person counts for each grouping set by merging the output of ``people_sketches``."""
    estimate = hll_sketch_estimate(hll_union_agg("people_sketch"))
    return sketches.groupingSets(grouping_sets, *SUMMARY_KEY).agg(
        estimate.alias("people_estimate")
    )


def estimate_percentiles(
    cases: DataFrame,
    measures: Sequence[str] = ("burden_pct", "capacity", "total_debt"),
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of each measure per month and department. Every estimate is an observed value."""
    group_keys = ["ref_month", "department"]
    fractions = [pct / 100 for pct in percentiles]

    def approx_percentiles(name: str) -> Column:
        return percentile_approx(
            col(name).cast("double"), fractions, _QUANTILE_ACCURACY
        ).alias(name)

    summaries = cases.groupBy(*group_keys).agg(
        count("*").alias("cases"), *map(approx_percentiles, measures)
    )
    by_measure = summaries.unpivot(
        [*group_keys, "cases"], list(measures), "measure_name", "estimates"
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "estimates")
    estimates = by_measure.select("*", explode(percentile_map).alias("pct", "estimate"))
    return estimates.select(*group_keys, "measure_name", "pct", "cases", "estimate")


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Find the non-empty values in each string column that account for a large share of the rows.

    Every value with at least ``share`` of the rows is reported, and none with less than half of that. Each input
    partition is reduced to a frequent-items sketch, and only the items in those sketches are shuffled and summed.
    """
    num_counters = lit(ceil(_COUNTERS_PER_VALUE / share))

    def approx_top_k(name: str) -> Column:
        return call_function(
            "approx_top_k", nullif(name, lit("")), num_counters, num_counters
        ).alias(name)

    per_partition = (
        df.withColumn("split", spark_partition_id())
        .groupBy("split")
        .agg(*map(approx_top_k, columns))
    )
    return (
        per_partition.unpivot([], list(columns), "column_name", "items")
        .select("column_name", inline("items"))
        .groupBy("column_name", col("item").alias("key_value"))
        .agg(F.sum("count").alias("rows_estimate"))
        .filter(
            col("key_value").isNotNull()
            & (col("rows_estimate") >= 0.75 * share * df.count())
        )
    )
