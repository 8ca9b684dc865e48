"""Scenario analysis: alternative subsistence floors and monthly projections."""

from collections.abc import Sequence
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from evenkeel.functions import finance
from evenkeel.functions.finance import sum_money, to_cents, integer_divide
from evenkeel.operators.ordered import running_totals
from evenkeel.plans.portfolio import Portfolio, scale_by_form_count
from evenkeel.policy import BAND_LIMITS
from evenkeel.schema import CASE_KEY, MONEY, MONEY_TOTAL

CANDIDATE_FLOORS = tuple(Decimal(amount) for amount in range(0, 3001, 300))
TARGET_PERCENTAGES = (50, 75, 90)

_GROUP_KEY = ["ref_month", "department"]


def floor_sensitivity(
    cases: DataFrame, floors: Sequence[Decimal] = CANDIDATE_FLOORS
) -> DataFrame:
    """For each of ``floors``, sum the proposals and count the people with zero capacity or fully covered debt."""
    floor_amounts = array_distinct(array(*(lit(floor).cast(MONEY) for floor in floors)))
    floor = col("floor_amount")
    scenarios = cases.withColumn("floor_amount", explode(floor_amounts))
    scenarios = scenarios.withColumn("capacity", finance.payment_capacity(floor))
    return scenarios.groupBy("floor_amount", *_GROUP_KEY).agg(
        count("*").alias("people"),
        count_if(col("basic_expense") < floor).alias("raised_to_floor"),
        count_if(col("capacity") == 0).alias("no_capacity"),
        count_if(col("capacity") >= col("total_debt")).alias("fully_covered"),
        sum_money(finance.proposal()).alias("proposed_installment"),
    )


def compute_break_even_floor(
    cases: DataFrame, targets: Sequence[int] = TARGET_PERCENTAGES
) -> DataFrame:
    """Compute the highest floor, to the cent, that retains each target percentage of the proposal total.

    As the floor decreases, a case starts paying at its income and pays its full proposal at income minus
    proposal. The total is piecewise linear between these breakpoints, so one sorted pass finds the segment
    that meets each target, and the floor is solved in closed form without an iterative search.
    """
    if not all(0 < target <= 100 for target in targets):
        raise ValueError(
            f"targets must be percentages above 0 and up to 100, not {targets}"
        )

    def make_breakpoint(amount: Column, slope_delta: int) -> Column:
        return struct(amount.cast(MONEY).alias("bend"), lit(slope_delta).alias("step"))

    income = col("net_income")
    proposal = finance.proposal()
    breakpoints = (
        cases.filter(proposal > 0)
        .select(
            *_GROUP_KEY,
            inline(
                array(
                    make_breakpoint(income, 1), make_breakpoint(income - proposal, -1)
                )
            ),
        )
        .groupBy(*_GROUP_KEY, "bend")
        .agg(F.sum("step").alias("step"))
        .withColumn("weight", (col("bend") * col("step")).cast(MONEY_TOTAL))
    )
    cumulative = running_totals(
        breakpoints,
        _GROUP_KEY,
        [desc("bend")],
        running={"steps": col("step"), "weights": col("weight")},
        overall={"baseline_total": col("weight")},
    )

    # On the segment above a breakpoint, the total at floor f is intercept - slope * f.
    segments = cumulative.select(
        *_GROUP_KEY,
        "bend",
        col("baseline_total").cast(MONEY_TOTAL),
        (col("weights") - col("weight")).cast(MONEY_TOTAL).alias("intercept"),
        (col("steps") - col("step")).alias("slope"),
        explode(lit(sorted(set(targets)))).alias("target_pct"),
    )
    intercept = col("intercept")
    slope = col("slope")
    surplus = intercept * 100 - col("baseline_total") * col("target_pct")
    highest_segment = (
        segments.filter(surplus >= col("bend") * slope * 100)
        .groupBy(*_GROUP_KEY, "target_pct", "baseline_total")
        .agg(
            max_by("intercept", "bend").alias("intercept"),
            max_by("slope", "bend").alias("slope"),
        )
    )
    floor = finance.from_cents(integer_divide(surplus, slope))
    result_columns = {
        "floor_amount": floor,
        "proposed_total": (intercept - floor * slope).cast(MONEY_TOTAL),
    }
    return highest_segment.withColumns(result_columns).drop("intercept", "slope")


def repayment_projection(cases: DataFrame, months: int = 60) -> DataFrame:
    """Project monthly collections and remaining debt, assuming every case pays its capacity with no interest.

    Cases are first aggregated into cohorts by payoff month, so only a few rows are exploded into months.
    """
    debt = col("total_debt")
    capacity = col("capacity")
    payments_needed = integer_divide(to_cents(debt, 28) - 1, to_cents(capacity)) + 1
    months_to_payoff = when(capacity * months >= debt, payments_needed).otherwise(
        months + 1
    )
    cohorts = cases.groupBy(*_GROUP_KEY, months_to_payoff.alias("clears_in")).agg(
        sum_money(debt).alias("total_debt"),
        sum_money(capacity).alias("capacity"),
        count_if(capacity > 0).alias("payers"),
    )
    month = col("month_no")
    payoff_month = col("clears_in")

    def balance_after(num_payments: Column) -> Column:
        return when(
            num_payments < payoff_month, debt - capacity * num_payments
        ).otherwise(0)

    return (
        cohorts.withColumn("month_no", explode(sequence(lit(1), lit(months))))
        .groupBy(*_GROUP_KEY, "month_no")
        .agg(
            sum_money(balance_after(month - 1) - balance_after(month)).alias(
                "collected"
            ),
            F.sum(when(month <= payoff_month, col("payers")).otherwise(0)).alias(
                "paying_people"
            ),
            sum_money(balance_after(month)).alias("remaining_debt"),
            F.sum(when(month >= payoff_month, col("payers")).otherwise(0)).alias(
                "cleared_people"
            ),
        )
    )


def burden_runoff(portfolio: Portfolio) -> DataFrame:
    """Compute the months until expiring instalments alone reduce a case's burden to each band limit (null if never).

    A debt without a valid instalment count never expires.
    """
    term = when(col("installment_count") >= 1, col("installment_count"))
    with_terms = replace(portfolio, debts=portfolio.debts.withColumn("term", term))
    portfolio = with_terms.totalled_by("term").materialized("term")
    terms = portfolio.debts.select("person_id", "term", "installment")
    runoff = running_totals(
        terms, ["person_id"], [asc_nulls_last("term")], {"expired": col("installment")}
    )
    cases = portfolio.cases().select(
        *CASE_KEY, "band", "forms", "net_income", "current_installment"
    )
    installment = col("current_installment")

    def months_to(limit: int) -> Column:
        reached_by_term = finance.is_within_burden_limit(
            installment - scale_by_form_count("expired"), limit
        )
        return F.min(
            when(finance.is_within_burden_limit(installment, limit), 0).when(
                reached_by_term, col("term")
            )
        )

    agg_exprs = [
        months_to(limit).alias(f"months_to_{limit}") for limit in reversed(BAND_LIMITS)
    ]
    return portfolio.pair(runoff, cases).groupBy(*CASE_KEY, "band").agg(*agg_exprs)
