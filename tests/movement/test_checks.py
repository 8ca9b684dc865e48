from evenkeel.quality.suite import SUITE, not_null, relationships, run_checks, unique
from evenkeel.session import create_small_dataframe
from tests.support import rows


def test_checks_that_shuffle_keys_run_as_separate_queries(spark, as_if_large, capsys):
    tables = {"child": spark.range(100).selectExpr("nullif(id % 90, 50) as key")}
    tables["parent"] = spark.range(87).toDF("key")
    checks = [
        not_null("child", "key"),
        relationships("child", "key", "parent"),
        unique("child", "key"),
    ]
    results_df = run_checks(spark, tables, checks)
    assert [row[1] for row in rows(results_df)] == [1, 3, 10]
    results_df.explain()
    assert "hashpartitioning(key" not in capsys.readouterr().out


def test_join_checks_scan_fact_table_once_each_and_count_duplicate_rows(
    spark, store, scanned
):
    fact_rows = [("A", "stranger")] * 10 + [
        ("B", "other"),
        ("C", "P"),
        (None, None),
        ("", ""),
    ]
    quarantined_rows = [
        ("A", "repeated"),
        ("A", "repeated"),
        (None, "missing"),
        ("D", None),
    ]
    store.overwrite(
        "debt_fact",
        create_small_dataframe(spark, fact_rows, "debt_id string, person_id string"),
    )
    store.overwrite(
        "stage_forms",
        create_small_dataframe(spark, [("P",), ("P",), (None,)], "person_id string"),
    )
    store.overwrite(
        "quarantine_debts",
        create_small_dataframe(
            spark, quarantined_rows, "debt_id string, reason string"
        ),
    )
    expected = {"debt_fact.person_id.relationships": 12, "quarantine_leak": 20}

    results_df, scan_counts = scanned(
        lambda: run_checks(
            spark, store, [check for check in SUITE if check.name in expected]
        )
    )
    assert {name: violations for name, violations, _ in rows(results_df)} == expected
    assert scan_counts["debt_fact"] == len(expected)
