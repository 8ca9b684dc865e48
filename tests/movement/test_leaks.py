from evenkeel.quality.rules import quarantine_leaks
from tests.support import assert_rows_equal


def test_leak_check_shuffles_only_candidate_fact_rows(spark, shuffled):
    fact_df = spark.range(5000).selectExpr(
        "concat('D', id) as debt_id", "id as balance"
    )
    quarantined_df = spark.range(4998, 5200).selectExpr(
        "concat('D', id) as debt_id", "'repeated' as reason"
    )
    leaks_df, shuffle_counts = shuffled(
        lambda: quarantine_leaks(fact_df, quarantined_df)
    )
    assert_rows_equal(
        leaks_df, [("D4998", 4998, "repeated"), ("D4999", 4999, "repeated")]
    )
    assert shuffle_counts["balance"] < 250
