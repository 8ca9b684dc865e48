"""Creditor type prediction for debts with a missing or invalid type.

The model is a naive Bayes classifier built from count tables. It predicts from the creditor name, backing off
to the first word (Banco, Lojas, Energia) for rare or unseen names. Debt size and terms then distinguish, say, a
bank's loans from its cards. The tables are joined rather than collected, so it scales to any number of creditors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    regexp_extract,
    struct,
    try_divide,
    when,
)

from evenkeel.functions.text import fold_name, alphanumeric_name_key
from evenkeel.learning.holdout import TEST, TRAIN, assign_split
from evenkeel.operators.joins import salted_join
from evenkeel.policy import CREDITOR_TYPES
from evenkeel.storage.scratch import materialize

SUGGEST = "suggest"

# Pseudo-count: the weight of the prior, in debts, relative to the observed counts for a feature value.
_SMOOTHING = 3.0
_TERM_CAP = 36


def _categorical_features() -> dict[str, Column]:
    """Return the model's features as non-null string columns."""

    def bin_log2(value: Column, bins_per_doubling: int) -> Column:
        return coalesce(floor(log2(value) * bins_per_doubling).cast("string"), lit("?"))

    balance = col("balance").cast("double")
    installment = col("installment").cast("double")
    count = col("installment_count")
    term_bin = when(count >= 1, ceil(least(count, lit(_TERM_CAP)) / 3)).otherwise(0)
    return {
        "first_word": coalesce(
            regexp_extract(fold_name("creditor"), "[A-Z]+", 0), lit("")
        ),
        "name": coalesce(alphanumeric_name_key("creditor"), lit("")),
        "size": concat_ws("/", bin_log2(balance, 1), term_bin),
        "markup": bin_log2(
            try_divide(log(try_divide(installment * count, balance)), count), 2
        ),
    }


@dataclass(frozen=True)
class CreditorTypeModel:
    """Classifier that stores each type's training counts per feature value (``counts``) and overall (``totals``)."""

    counts: DataFrame
    totals: dict[str, int]

    @classmethod
    def fit(cls, debts: DataFrame) -> "CreditorTypeModel":
        features = _categorical_features()
        unpivoted = debts.withColumns(features).unpivot(
            "creditor_type", list(features), "clue", "value"
        )
        count_exprs = [
            count_if(col("creditor_type") == name).alias(name)
            for name in CREDITOR_TYPES
        ]
        counts = materialize(unpivoted.groupBy("clue", "value").agg(*count_exprs))
        totals = counts.filter("clue = 'size'").agg(*map(F.sum, CREDITOR_TYPES)).first()
        return cls(
            counts, {name: total or 0 for name, total in zip(CREDITOR_TYPES, totals)}
        )

    @property
    def commonest_type(self) -> str:
        return max(self.totals, key=self.totals.get)

    def suggest(self, debts: DataFrame) -> DataFrame:
        """Add the most likely type as ``suggested_type`` and its probability as ``confidence``."""
        features = _categorical_features()
        with_counts = with_features = debts.withColumns(features)
        for feature in features:
            lookup = self.counts.filter(col("clue") == feature)
            lookup = lookup.select(
                col("value").alias(feature),
                struct(*CREDITOR_TYPES).alias(f"{feature}_counts"),
            )
            with_counts = salted_join(
                with_counts, lookup, [feature], "left", like=with_features
            )
        scored = with_counts.withColumns(
            {name: self._score(name) for name in CREDITOR_TYPES}
        )
        best = greatest(
            *(
                struct(col(name).alias("score"), lit(name).alias("type"))
                for name in CREDITOR_TYPES
            )
        )
        confidence = best["score"] / sum(map(col, CREDITOR_TYPES))
        return scored.select(
            *debts.columns,
            best["type"].alias("suggested_type"),
            confidence.alias("confidence"),
        )

    def _score(self, creditor_type: str) -> Column:
        def estimate_prob(feature: str, backoff_prob: Column) -> Column:
            counts = col(f"{feature}_counts")
            total = sum(counts[name] for name in CREDITOR_TYPES)
            return coalesce(
                (counts[creditor_type] + backoff_prob * _SMOOTHING)
                / (total + _SMOOTHING),
                backoff_prob,
            )

        prior = lit(
            (self.totals[creditor_type] + 1)
            / (sum(self.totals.values()) + len(CREDITOR_TYPES))
        )
        prob_given_name = estimate_prob("name", estimate_prob("first_word", prior))
        return (
            prob_given_name
            * (estimate_prob("size", prior) / prior)
            * (estimate_prob("markup", prior) / prior)
        )


def suggest_creditor_types(debts: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Train on cleaned debts and return predictions for test and unlabelled rows, along with test metrics."""
    split = when(
        col("creditor_type").isin(*CREDITOR_TYPES), assign_split("debt_id")
    ).otherwise(SUGGEST)
    output_columns = ["debt_id", "creditor", "creditor_type", "row_use"]
    debts = materialize(
        debts.withColumn("row_use", split).select(
            *output_columns, "balance", "installment", "installment_count"
        )
    )
    model = CreditorTypeModel.fit(debts.filter(col("row_use") == TRAIN))
    suggestions = model.suggest(debts.filter(col("row_use") != TRAIN))
    suggestions = materialize(
        suggestions.select(*output_columns, "suggested_type", "confidence")
    )
    metrics = suggestions.filter(col("row_use") == TEST).agg(
        F.count("*").alias("test_rows"),
        count_if(col("suggested_type") != col("creditor_type")).alias("errors"),
        count_if(col("creditor_type") != model.commonest_type).alias("baseline_errors"),
    )
    return suggestions, metrics.first().asDict()
