"""Compare jobs that cannot be expressed in SQL against brute-force reference implementations."""

import re
from collections import Counter, defaultdict
from decimal import Decimal, localcontext
from itertools import combinations, product

import pytest

from evenkeel.analytics import jobs as analytics
from evenkeel.plans.jobs import admit_records
from evenkeel.resolution import jobs as resolution
from tests.support import (
    add_parquet_file,
    assert_rows_equal,
    find_connected_components,
    debt,
    form,
    run_sql,
    records,
    rows,
    run_sql_spec,
    within_one_edit,
)


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_identity_conflict_clusters(spark, data_dir):
    people_by_debt = defaultdict(set)
    for row in records(run_sql_spec(data_dir, "clean_debts")):
        if row["debt_id"] and row["person_id"]:
            people_by_debt[row["debt_id"]].add(row["person_id"])
    conflict_counts = Counter(
        person
        for people in people_by_debt.values()
        if len(people) > 1
        for person in people
    )
    clusters = find_connected_components(
        pair for people in people_by_debt.values() for pair in combinations(people, 2)
    )
    expected = [
        (person, people[0], len(people), conflict_counts[person])
        for people in clusters
        for person in people
    ]
    assert_rows_equal(resolution.identity_conflict_clusters(spark, data_dir), expected)


def compute_name_clusters(data_dir):
    counts = Counter(
        row["creditor"]
        for row in records(run_sql_spec(data_dir, "clean_debts"))
        if row["creditor"]
    )
    accent_map = str.maketrans("ÁÀÃÂÉÊÍÓÔÕÚÜÇ", "AAAAEEIOOOUUC")
    match_keys = {
        name: key
        for name in counts
        if (key := re.sub("[^A-Z0-9]", "", name.upper().translate(accent_map)))
    }

    def is_match(a, b):
        return a == b or (min(len(a), len(b)) >= 8 and within_one_edit(a, b))

    clusters = find_connected_components(
        (a, b)
        for a, b in product(match_keys, repeat=2)
        if is_match(match_keys[a], match_keys[b])
    )
    return [
        (name, counts[name], max(names, key=counts.get), len(names))
        for names in clusters
        for name in names
    ]


def test_creditor_name_clusters(spark, data_dir):
    assert_rows_equal(
        resolution.creditor_name_clusters(spark, data_dir),
        compute_name_clusters(data_dir),
    )


def test_canonical_statement_matches_spec_with_canonical_names(
    spark, as_if_large, awkward_dir, tmp_path
):
    canonical_names = {
        name: canonical for name, _, canonical, _ in compute_name_clusters(awkward_dir)
    }
    debts = rows(
        run_sql(
            awkward_dir,
            "SELECT * REPLACE (trim(creditor, ' ') AS creditor) FROM raw_debts",
        )
    )
    add_parquet_file(
        tmp_path,
        "raw_debts",
        [(*row[:2], canonical_names.get(row[2], row[2]), *row[3:]) for row in debts],
    )
    add_parquet_file(
        tmp_path, "raw_forms", rows(run_sql(awkward_dir, "SELECT * FROM raw_forms"))
    )
    assert_rows_equal(
        resolution.canonical_creditor_statement(spark, awkward_dir),
        run_sql_spec(tmp_path, "creditor_statement"),
    )


def test_break_even_floor(spark, as_if_large, data_dir):
    groups = defaultdict(list)
    for case in records(run_sql_spec(data_dir, "person_month")):
        if case["department"] is not None:
            groups[case["ref_month"], case["department"]].append(case)

    def compute_total(group, floor):
        limits = (
            (case["net_income"] - max(case["basic_expense"], floor), case["total_debt"])
            for case in groups[group]
        )
        return sum(max(min(amounts), 0) for amounts in limits)

    actual = records(analytics.break_even_floor(spark, data_dir))
    expected_keys = [
        (*group, target)
        for group in groups
        if compute_total(group, 1200)
        for target in (50, 75, 90)
    ]
    assert_rows_equal([tuple(row.values())[:3] for row in actual], expected_keys)
    for row in actual:
        group, floor = (row["ref_month"], row["department"]), row["floor_amount"]
        assert (row["baseline_total"], row["proposed_total"]) == (
            compute_total(group, 1200),
            compute_total(group, floor),
        )
        target = row["baseline_total"] * row["target_pct"] / 100
        assert (
            compute_total(group, floor + Decimal("0.01"))
            < target
            <= compute_total(group, floor)
        )


def factor_by_bisection(balance, installment, count):
    with localcontext(prec=50, Emin=-(10**15), Emax=10**15):
        low, high = Decimal(1), 1 + installment / balance
        while high - low > high * Decimal("1e-14"):
            mid = (low + high) / 2
            present_value = installment * (1 - mid**-count) / (mid - 1)
            low, high = (mid, high) if present_value > balance else (low, mid)
        return float(high)


def test_implied_interest_across_full_range_of_terms(spark, tmp_path):
    amounts = [
        "0.01",
        "1",
        "99.99",
        "100",
        "1199.99",
        "1200",
        "50000",
        "21474836.46",
        "9999999999999999.99",
    ]
    counts = [None, "0", "1", "2", "12", "84", "600", "100000", "2147483647"]
    terms = enumerate(product(amounts, ["0", *amounts], counts))
    add_parquet_file(
        tmp_path,
        "raw_debts",
        [
            debt(f"D{i}", "P", balance, installment, count=count)
            for i, (balance, installment, count) in terms
        ],
    )

    def compute_expected(balance, installment, count):
        if not count:
            return "no_term", None
        if installment * count == balance:
            return "interest_free", 1.0
        if installment * count < balance:
            return "never_repaid", None
        return "solved", factor_by_bisection(balance, installment, count)

    actual_df = analytics.implied_interest(spark, str(tmp_path))
    debts = admit_records(spark, str(tmp_path)).select(actual_df.columns[:5]).collect()
    assert_rows_equal(actual_df, [(*row, *compute_expected(*row[2:])) for row in debts])


def test_allocate_cents_preserves_total_for_max_amounts(spark, tmp_path):
    add_parquet_file(tmp_path, "raw_forms", [form("P", "9999999999999999.99")] * 3)
    add_parquet_file(
        tmp_path,
        "raw_debts",
        [debt(f"D{i}", "P", f"999999999999999{i % 7}.9{i % 3}") for i in range(40)],
    )
    payable_df = analytics.allocate_cents(spark, str(tmp_path))
    assert_rows_equal(payable_df, run_sql_spec(tmp_path, "allocate_cents"))
    assert sum(row["payable_installment"] for row in records(payable_df)) == Decimal(
        "9999999999998799.99"
    )
