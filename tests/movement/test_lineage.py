import pytest

from evenkeel.analytics.jobs import summary_lineage
from evenkeel.operators import sieve
from tests.support import add_parquet_file, assert_rows_equal, debt, form, run_sql_spec


def test_lineage_shuffles_non_skewed_debts_once_after_admission(
    spark, tmp_path, shuffled
):
    add_parquet_file(
        tmp_path, "raw_forms", [form(f"P{i}") for i in range(500)] + [form("P1")]
    )
    add_parquet_file(
        tmp_path,
        "raw_debts",
        [debt(f"D{i}", f"P{i // 2}", batch=f"lote_0{i % 2}") for i in range(1000)],
    )
    lineage_df, shuffle_counts = shuffled(lambda: summary_lineage(spark, str(tmp_path)))
    assert_rows_equal(lineage_df, run_sql_spec(tmp_path, "summary_lineage"))
    assert shuffle_counts["creditor_type"] < 2200


@pytest.mark.parametrize("crowded", [False, True])
def test_edge_case_lineage_matches_sql_spec_on_both_code_paths(
    spark, as_if_large, tmp_path, monkeypatch, crowded
):
    if crowded:
        monkeypatch.setattr(sieve, "_MOST_WORDS", 1)
        monkeypatch.setattr("evenkeel.analytics.lineage._SAMPLED_SHARE", 0.3)
    # Synthetic data: missing IDs, duplicate forms and debts, very large amounts, and hot-key debtors.
    person_ids = [f"P{i}" for i in range(80)]
    max_amount = "9999999999999999.99"
    forms = [
        form(person_id)
        for person_id in [
            *person_ids,
            *person_ids[:30],
            "hot",
            "hot twice",
            "no debts",
            None,
        ]
    ]
    forms += [
        form("hot twice", month="2026-07-01"),
        form("P40", department=None),
        form("adrift", department=None),
    ]
    debtor_ids = [
        *person_ids * 2,
        *["hot", "hot twice", "hot without form"] * 20,
        "adrift",
        "no form",
        None,
        " ",
    ]
    debts = [
        debt(f"D{i}", person_id, f"{i + 1}.37", str(i * 7))
        for i, person_id in enumerate(debtor_ids)
    ]
    debts += [
        debts[50],
        debt(None, "P51"),
        debt("bad", "P52", None),
        *(debt(debt_id, "P53", max_amount) for debt_id in "XY"),
    ]
    add_parquet_file(tmp_path, "raw_forms", forms)
    add_parquet_file(tmp_path, "raw_debts", debts)
    assert_rows_equal(
        summary_lineage(spark, str(tmp_path)), run_sql_spec(tmp_path, "summary_lineage")
    )


def test_empty_tables_have_no_lineage(spark, as_if_large, empty_dir):
    assert summary_lineage(spark, empty_dir).count() == 0
