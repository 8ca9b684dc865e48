"""Robust regression of basic expense on income and department.

Expense is modelled as a power of income with a factor per department. The curve is fitted to the medians of
narrow income brackets, which takes one pass over the data. The medians are robust to misparsed expenses, and a
Cauchy loss downweights brackets whose incomes were misparsed by orders of magnitude.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    expm1,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
)

from evenkeel.learning.holdout import TEST, TRAIN, assign_split
from evenkeel.policy import DEPARTMENTS
from evenkeel.storage.scratch import materialize

# With amounts between a cent and 10^16, this gives fewer than 420 brackets for each department.
_BRACKETS_PER_LOG_UNIT = 10
# Cauchy loss scale: a bracket with this log-expense residual gets half weight.
_LOSS_SCALE = 0.2
_IRLS_ITERATIONS = 30
_MAX_LOG_AMOUNT = float(np.log(1e16))
_REVIEW_RATIO = 2


def _department_index() -> Column:
    """Return the 1-based index of an approved department, or 0 if the department is unknown or null."""
    return coalesce(
        array_position(lit(list(DEPARTMENTS)), col("department")), lit(0)
    ).cast("int")


@dataclass(frozen=True)
class ExpenseModel:
    """``log(1 + expense) = levels[department] + elasticity * (log(income) - typical_log_income)``."""

    typical_log_income: float = 0.0
    elasticity: float = 0.0
    levels: tuple[float, ...] = (0.0,) * (len(DEPARTMENTS) + 1)

    @classmethod
    def fit(cls, forms: DataFrame) -> "ExpenseModel":
        log_income = log("net_income")
        brackets = forms.groupBy(
            _department_index(), floor(log_income * _BRACKETS_PER_LOG_UNIT)
        ).agg(
            count("*"), avg(log_income), percentile_approx(log1p("basic_expense"), 0.5)
        )
        bracket_stats = np.array(sorted(brackets.collect()), float)
        if not len(bracket_stats):
            return cls()
        departments, _, counts, log_incomes, log_expenses = bracket_stats[
            np.argsort(bracket_stats[:, 3])
        ].T
        median = log_incomes[np.searchsorted(np.cumsum(counts), counts.sum() / 2)]

        # A ridge penalty shrinks each department's offset from the intercept towards zero, with one person's weight.
        one_hot = np.eye(len(DEPARTMENTS) + 1)
        design = np.column_stack(
            [
                log_incomes - median,
                np.ones_like(log_incomes),
                one_hot[departments.astype(int)],
            ]
        )
        penalty = np.column_stack([np.zeros((len(one_hot), 2)), one_hot])
        # IRLS: the first iteration favours incomes near the median; later ones favour brackets with small residuals.
        residuals = log_incomes - median
        for _ in range(_IRLS_ITERATIONS):
            weights = np.sqrt(counts / (1 + (residuals / _LOSS_SCALE) ** 2))
            targets = np.concatenate([log_expenses * weights, np.zeros(len(one_hot))])
            coefficients = np.linalg.lstsq(
                np.vstack([design * weights[:, None], penalty]), targets
            )[0]
            residuals = log_expenses - design @ coefficients
        elasticity, intercept, *department_offsets = coefficients
        return cls(
            float(median),
            float(elasticity),
            tuple(float(intercept + offset) for offset in department_offsets),
        )

    def expected_expense(self) -> Column:
        centred_log_income = log("net_income") - self.typical_log_income
        log_expense = (
            lit(list(self.levels))[_department_index()]
            + centred_log_income * self.elasticity
        )
        return expm1(least(greatest(log_expense, lit(0.0)), lit(_MAX_LOG_AMOUNT)))


def review_expenses(current_forms: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Return each person's predicted expense and the test metrics, flagging expenses over twice the prediction."""
    declared = col("basic_expense").cast("double")
    people = current_forms.select(
        "person_id", "department", "net_income", "basic_expense"
    )
    people = materialize(people.withColumn("row_use", assign_split("person_id")))
    train_df = people.filter(col("row_use") == TRAIN)
    predictions = people.withColumn(
        "expected_expense", ExpenseModel.fit(train_df).expected_expense()
    )

    baseline = train_df.agg(percentile_approx(declared, 0.5)).first()[0]
    metrics = predictions.filter(col("row_use") == TEST).agg(
        count("*").alias("test_rows"),
        percentile_approx(F.abs(declared - col("expected_expense")), 0.5).alias(
            "median_error"
        ),
        percentile_approx(F.abs(declared - lit(baseline)), 0.5).alias(
            "baseline_median_error"
        ),
    )
    flagged = predictions.withColumn(
        "needs_review", declared > col("expected_expense") * _REVIEW_RATIO
    )
    return flagged, metrics.first().asDict()
