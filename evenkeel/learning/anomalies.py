"""Anomaly detection that ranks debts by their deviation from the creditor's baseline.

A baseline is the median and scaled interquartile range (IQR) of each feature, both robust to outliers. Baselines
are computed per creditor and type. For creditors with few debts, they are shrunk towards the type's baseline.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    log,
    percentile,
    rint,
    sqrt,
    struct,
    when,
)

from evenkeel.functions.text import alphanumeric_name_key
from evenkeel.operators.joins import salted_join
from evenkeel.operators.ordered import running_totals
from evenkeel.schema import DEBT_FIELDS
from evenkeel.storage.scratch import materialize

# Minimum spread per feature, so that tiny deviations are not flagged for creditors with uniform terms.
_MIN_SPREAD = {"balance": 0.1, "installment": 0.1, "term": 0.1, "interest": 0.01}
# The number of debts at which the creditor baseline and the type baseline have equal weight.
_SHRINKAGE_PRIOR_COUNT = 20
_IQR_PER_STDDEV = 1.349
_BINS_PER_MIN_SPREAD = 5

_CREDITOR_COLUMNS = ["creditor_key", "creditor_type"]


def _feature_columns() -> dict[str, Column]:
    """Return the features, log-scaled to reduce skew. A feature is null if any of its inputs is zero or null."""
    count = col("installment_count").cast("double")
    log_markup = log(
        col("installment").cast("double") * count / col("balance").cast("double")
    )
    return {
        "balance": log("balance"),
        "installment": log("installment"),
        "term": log(count),
        "interest": log_markup / greatest((count + 1) / 2, lit(1)),
    }


def _build_histograms(debts: DataFrame) -> DataFrame:
    """Count debts per creditor, feature and narrow bin. The range of amounts and terms bounds the number of bins."""

    def bin_feature(trait: str) -> Column:
        bin_width = _MIN_SPREAD[trait] / _BINS_PER_MIN_SPREAD
        return (rint(col("traits")[trait] / bin_width) * bin_width).alias(trait)

    values = debts.unpivot(
        _CREDITOR_COLUMNS,
        [bin_feature(trait) for trait in _MIN_SPREAD],
        "trait",
        "value",
    )
    return (
        values.dropna(subset="value")
        .groupBy(*_CREDITOR_COLUMNS, "trait", "value")
        .agg(F.count("*").alias("debts"))
    )


def _compute_robust_stats(
    histograms: DataFrame, group_keys: Sequence[str], output_column: str
) -> DataFrame:
    """Compute each feature's median, scaled IQR and debt count per group, as a struct named ``output_column``."""

    def compute_feature_stats(trait: str) -> Column:
        freq = when(col("trait") == trait, col("debts")).otherwise(0)
        quartiles = percentile("value", [0.25, 0.5, 0.75], freq)
        spread = (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV
        return struct(
            quartiles[1].alias("centre"),
            spread.alias("spread"),
            F.sum(freq).alias("debts"),
        ).alias(trait)

    return histograms.groupBy(*group_keys).agg(
        struct(*map(compute_feature_stats, _MIN_SPREAD)).alias(output_column)
    )


def _compute_smoothed_baselines(debts: DataFrame) -> DataFrame:
    """Compute each creditor's baseline (``norm``). Fewer debts mean more shrinkage towards the type's baseline."""
    histograms = materialize(_build_histograms(debts))
    # Small enough to broadcast: one row per approved creditor type.
    type_baselines = broadcast(
        _compute_robust_stats(histograms, ["creditor_type"], "general")
    )

    def apply_shrinkage(trait: str) -> Column:
        observed = col("own")[trait]
        prior = col("general")[trait]
        weight = observed["debts"] / (observed["debts"] + _SHRINKAGE_PRIOR_COUNT)
        centre, spread = (
            prior[stat] + coalesce(weight * (observed[stat] - prior[stat]), lit(0.0))
            for stat in ("centre", "spread")
        )
        spread = greatest(spread, lit(_MIN_SPREAD[trait]))
        return struct(centre.alias("centre"), spread.alias("spread")).alias(trait)

    joined_stats = _compute_robust_stats(histograms, _CREDITOR_COLUMNS, "own").join(
        type_baselines, "creditor_type"
    )
    return joined_stats.select(
        *_CREDITOR_COLUMNS, struct(*map(apply_shrinkage, _MIN_SPREAD)).alias("norm")
    )


def _robust_z_score(trait: str) -> Column:
    stats = col("norm")[trait]
    return coalesce(
        (col("traits")[trait] - stats["centre"]) / stats["spread"], lit(0.0)
    ).alias(f"{trait}_off")


def rank_anomalies(admitted_debts: DataFrame) -> DataFrame:
    """Return every debt with its ``anomaly_score`` and ``anomaly_rank``, where rank 1 is the most anomalous.

    The score is the Euclidean norm of the robust z-scores against the creditor's baseline. ``main_trait`` is the
    feature with the largest absolute z-score, and ``direction`` indicates whether it is ``high`` or ``low``.
    """
    features = struct(
        *(value.alias(trait) for trait, value in _feature_columns().items())
    )
    creditor_key = coalesce(alphanumeric_name_key("creditor"), lit(""))
    debts = materialize(
        admitted_debts.select(*DEBT_FIELDS, creditor_key.alias("creditor_key"))
    )
    # To shuffle only the debt columns, join baselines on the original creditor name and recompute the features.
    name_variants = debts.select("creditor", *_CREDITOR_COLUMNS).distinct()
    baselines = salted_join(
        name_variants,
        _compute_smoothed_baselines(debts.withColumn("traits", features)),
        _CREDITOR_COLUMNS,
    ).drop("creditor_key")
    with_baselines = salted_join(
        debts, materialize(baselines), ["creditor", "creditor_type"], null_safe=True
    )
    deviations = with_baselines.withColumn("traits", features).select(
        *DEBT_FIELDS, *map(_robust_z_score, _MIN_SPREAD)
    )

    z_scores = {trait: col(f"{trait}_off") for trait in _MIN_SPREAD}
    max_deviation = greatest(
        *(
            struct(F.abs(z), lit(trait).alias("trait"), z.alias("z"))
            for trait, z in z_scores.items()
        )
    )
    scored = deviations.select(
        *DEBT_FIELDS,
        max_deviation["trait"].alias("main_trait"),
        when(max_deviation["z"] >= 0, "high").otherwise("low").alias("direction"),
        sqrt(sum(z * z for z in z_scores.values())).alias("anomaly_score"),
    )
    return running_totals(
        scored, [], [desc("anomaly_score"), "debt_id"], {"anomaly_rank": 1}
    )
