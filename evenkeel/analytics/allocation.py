"""Two variants of a proposal's pro rata allocation: rounded to whole cents, and capped at current instalments.

A case with several forms counts each debt once per form. This is represented by the ``forms`` multiplier
rather than by duplicate rows.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, least, lit, when

from evenkeel.functions.finance import from_cents, proposal, to_cents, integer_divide
from evenkeel.operators.joins import salted_join
from evenkeel.operators.ordered import running_totals
from evenkeel.plans.portfolio import Portfolio, scale_by_form_count
from evenkeel.schema import CASE_KEY


def allocate_cents(portfolio: Portfolio) -> DataFrame:
    """Allocate whole-cent instalments that sum exactly to each proposal, using the largest remainder method.

    All arithmetic uses integer cents, so the result is exact for balances of any size.
    """
    portfolio = portfolio.materialized("debt_id")
    cases = portfolio.proposed_cases().select(
        *CASE_KEY,
        "forms",
        to_cents(proposal()).alias("offered"),
        to_cents(col("total_debt"), 28).alias("owed"),
    )
    numerator = col("offered") * to_cents(col("balance"))
    debt_cents = col("owed")
    form_count = col("forms")
    shares = portfolio.pair(portfolio.debts, cases).select(
        "debt_id",
        *CASE_KEY,
        "forms",
        "offered",
        integer_divide(numerator, debt_cents).alias("whole_cents"),
        (numerator % debt_cents).alias("remainder"),
    )
    ranked_shares = running_totals(
        shares,
        CASE_KEY,
        [desc("remainder"), "debt_id"],
        running={"served": form_count},
        overall={"handed_out": col("whole_cents") * form_count},
    )
    remaining_cents = col("offered") - col("handed_out") - (col("served") - form_count)
    extra_cents = least(greatest(remaining_cents, lit(0)), form_count)
    payable = from_cents(col("whole_cents") * form_count + extra_cents)
    return ranked_shares.select(
        "debt_id",
        "ref_month",
        "department",
        "person_id",
        payable.alias("payable_installment"),
    )


def capped_allocation(portfolio: Portfolio) -> DataFrame:
    """Allocate capacity pro rata by balance, up to each debt's ``cap``: the lesser of its instalment and balance.

    The excess from capped debts is redistributed to the others, which all receive the same ``rate`` of their balance.
    """
    portfolio = portfolio.materialized("debt_id")
    cap = least("installment", "balance")
    rates = _solve_allocation_rates(portfolio, cap)
    rates_per_form = salted_join(portfolio.forms.select(*CASE_KEY), rates, CASE_KEY)
    pro_rata = col("rate") * col("balance").cast("double")
    return portfolio.pair(portfolio.debts, rates_per_form).select(
        "debt_id",
        *CASE_KEY,
        cap.alias("cap"),
        least(cap.cast("double"), pro_rata).alias("capped_installment"),
    )


def _solve_allocation_rates(portfolio: Portfolio, cap: Column) -> DataFrame:
    """Solve for the rate that allocates each case's full capacity, or infinity if the capacity covers all caps.

    Debts reach their caps in order of cap-to-balance ratio. Treating each prefix of that order as capped gives a
    candidate rate for the rest. No candidate exceeds the true rate and one equals it, so the maximum is the solution.
    """
    cap_ratio = (cap.cast("double") / col("balance").cast("double")).alias("fills_at")
    debts = portfolio.debts.select(
        "person_id", "debt_id", "balance", cap.alias("cap"), cap_ratio
    )
    prefix_sums = running_totals(
        debts,
        ["person_id"],
        ["fills_at", "debt_id"],
        running={"caps_so_far": col("cap"), "balances_so_far": col("balance")},
    ).select(
        "person_id",
        (col("caps_so_far") - col("cap")).alias("capped"),
        (col("balances_so_far") - col("balance")).alias("capped_balance"),
    )
    cases = portfolio.proposed_cases(F.sum(cap).alias("all_caps"))
    remaining_capacity = col("capacity") - scale_by_form_count("capped")
    uncapped_balance = col("total_debt") - scale_by_form_count("capped_balance")
    candidate_rate = remaining_capacity.cast("double") / uncapped_balance.cast("double")
    rate = when(col("capacity") >= scale_by_form_count("all_caps"), math.inf).otherwise(
        candidate_rate
    )
    return (
        portfolio.pair(prefix_sums, cases)
        .groupBy(*CASE_KEY)
        .agg(F.max(rate).alias("rate"))
    )
