"""Risk model that uses debt features to predict which debtors without a valid form cannot afford their instalments."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    log1p,
    when,
)

from evenkeel.functions.finance import sum_money
from evenkeel.learning.holdout import TEST, TRAIN, assign_split
from evenkeel.policy import CREDITOR_TYPES
from evenkeel.storage.scratch import materialize

SCREEN = "screen"


def _debt_features() -> Column:
    """Aggregate a person's debts into a feature array describing debt load, with debt size as a proxy for income."""
    installment = col("installment").cast("double")
    balance = col("balance").cast("double")
    log_term = when(col("installment_count").between(1, 600), log("installment_count"))
    return array(
        log1p(F.sum(installment)),
        log1p(F.max(installment)),
        log(F.sum(balance)),
        log(count("*")),
        avg(log1p(installment)),
        avg(log(balance)),
        coalesce(avg(log_term), lit(0.0)),
        *(
            avg((col("creditor_type") == name).cast("double"))
            for name in CREDITOR_TYPES[1:]
        ),
    )


def score_debtor_risk(
    current_forms: DataFrame, admitted_debts: DataFrame
) -> tuple[DataFrame, dict[str, float]]:
    """Train on debtors with a form and return a risk score for every debtor, along with test ranking metrics."""
    debtors = admitted_debts.groupBy("person_id").agg(
        count("*").alias("debts"),
        sum_money("installment").alias("current_installment"),
        _debt_features().alias("features"),
    )
    labels = {
        "over_capacity": col("current_installment") > col("capacity"),
        "row_use": when(col("capacity").isNull(), SCREEN).otherwise(
            assign_split("person_id")
        ),
    }
    capacities = current_forms.select("person_id", "capacity")
    people = materialize(
        debtors.join(capacities, "person_id", "left")
        .withColumns(labels)
        .drop("capacity")
    )
    scored = people.withColumn(
        "risk_score", _fit_risk_model(people.filter(col("row_use") == TRAIN))
    ).drop("features")
    return scored, _evaluate_ranking(scored.filter(col("row_use") == TEST))


def _count_classes(df: DataFrame) -> tuple[int, int]:
    return tuple(
        df.agg(count_if("over_capacity"), count_if(~col("over_capacity"))).first()
    )


def _fit_risk_model(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its probability column, or the smoothed base rate if a class is missing."""
    n_pos, n_neg = _count_classes(train_df)
    if not (n_pos and n_neg):
        return lit((n_pos + 1) / (n_pos + n_neg + 2))
    examples = train_df.select(
        array_to_vector("features").alias("features"),
        col("over_capacity").cast("double"),
    )
    model = LogisticRegression(
        labelCol="over_capacity", regParam=1e-3, maxIter=25, tol=1e-4
    ).fit(examples)
    weights = model.coefficients.toArray().tolist()
    log_odds = (
        sum(col("features")[i] * weight for i, weight in enumerate(weights))
        + model.intercept
    )
    return 1 / (1 + exp(-log_odds))


def _evaluate_ranking(test_df: DataFrame) -> dict[str, float]:
    n_pos, n_neg = _count_classes(test_df)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk_score", labelCol="over_capacity"
    )
    examples = test_df.select("risk_score", col("over_capacity").cast("double"))
    return {
        "test_rows": n_pos + n_neg,
        "area_under_roc": evaluator.evaluate(examples) if n_pos and n_neg else None,
    }
