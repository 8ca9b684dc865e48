"""Analytics on admitted debts alone: amount outliers, implied interest and creditor overlap."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, exp, expm1, greatest, log, log1p, when

from evenkeel.functions.text import is_non_empty
from evenkeel.operators.ordered import exact_medians
from evenkeel.operators.overlap import overlapping_sets
from evenkeel.plans import staging
from evenkeel.storage.scratch import materialize

# Enough iterations to converge to double precision from the initial guess, for any term and rate.
_NEWTON_STEPS = 7


def find_amount_outliers(raw_debts: DataFrame, factor: int = 50) -> DataFrame:
    """Find admitted balances more than ``factor`` times above or below the exact median for their creditor type.

    The raw text is included because the usual cause is a misparsed or missing separator.
    """
    admitted = staging.admit_debts(
        staging.clean_debts(raw_debts.withColumn("raw_balance", col("balance")))
    )
    admitted = materialize(
        admitted.select(
            "debt_id", "person_id", "creditor_type", "raw_balance", "balance"
        )
    )
    # Small enough to broadcast: one row per approved creditor type.
    medians = exact_medians(admitted, ["creditor_type"], "balance").select(
        "creditor_type", col("lower_median").alias("median_balance")
    )
    balance = col("balance")
    median = col("median_balance")
    direction = when(balance > median * factor, "high").when(
        balance * factor < median, "low"
    )
    with_medians = admitted.join(broadcast(medians), "creditor_type")
    return with_medians.select(
        *admitted.columns, median, direction.alias("direction")
    ).dropna(subset="direction")


def compute_implied_interest(admitted_debts: DataFrame) -> DataFrame:
    """Compute the monthly factor (1 + rate) at which the present value of a debt's instalments equals its balance."""
    count = col("installment_count")
    balance = col("balance")
    total_repaid = col("installment") * count
    outcome = (
        when(count.isNull() | (count < 1), "no_term")
        .when(total_repaid < balance, "never_repaid")
        .when(total_repaid == balance, "interest_free")
        .otherwise("solved")
    )
    debts = admitted_debts.select(
        "debt_id",
        "creditor_type",
        "balance",
        "installment",
        "installment_count",
        outcome.alias("outcome"),
    )
    markup = when(
        col("outcome") == "solved",
        (total_repaid - balance).cast("double") / balance.cast("double"),
    )
    solved = _with_log_factor(
        debts.withColumns({"n": count.cast("double"), "log_markup": log1p(markup)})
    )
    factor = when(col("outcome") == "interest_free", 1.0).otherwise(exp("x"))
    return solved.select(*debts.columns, factor.alias("monthly_factor"))


def _with_log_factor(debts: DataFrame) -> DataFrame:
    """Add ``x``, the log monthly factor that solves ``log(mean_discount) + log_markup = 0`` for ``n`` payments.

    In log space the equation is convex and does not overflow. Newton's method converges from the upper bound
    given by a perpetuity, provided it is clamped to the lower bound given by the mean payment date.
    """
    n = col("n")
    log_markup = col("log_markup")
    x = col("x")
    mean_discount = -expm1(-n * x) / (n * expm1(x))
    # Macaulay duration. The closed form suffers catastrophic cancellation at near-zero rates.
    duration = when(n * x < 1e-6, (n + 1) / 2).otherwise(
        -1 / expm1(-x) - n / expm1(n * x)
    )
    next_x = greatest(
        x + (log(mean_discount) + log_markup) / duration, log_markup * 2 / (n + 1)
    )
    debts = debts.withColumn("x", log1p(exp(log_markup) / n))
    for _ in range(_NEWTON_STEPS):
        debts = debts.withColumn("x", next_x)
    return debts


def compute_creditor_overlap(
    admitted_debts: DataFrame, min_shared: int = 5
) -> DataFrame:
    """Return creditor pairs that share at least ``min_shared`` debtors, as candidates for joint negotiation."""
    with_creditor = admitted_debts.filter(is_non_empty("creditor"))
    pairs = overlapping_sets(
        with_creditor.selectExpr("creditor as set_id", "person_id as member"),
        min_shared,
    )
    return pairs.selectExpr(
        "set_a as creditor_a",
        "set_b as creditor_b",
        "shared as shared_people",
        "size_a as people_a",
        "size_b as people_b",
        "shared / (size_a + size_b - shared) as overlap_share",
    )
