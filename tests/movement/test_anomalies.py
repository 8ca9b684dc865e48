from evenkeel.learning.anomalies import rank_anomalies
from tests.support import rows


def test_ranking_shuffles_debts_at_most_twice_without_features(spark, shuffled):
    debts_df = spark.range(600).selectExpr(
        "concat('D', id) as debt_id",
        "'P' as person_id",
        "array('Banco Sol', 'BANCO SOL', 'Loja', null)[int(id % 4)] as creditor",
        "'banco' as creditor_type",
        "cast(1000 + id % 97 as decimal(18,2)) as balance",
        "cast(100 + id % 13 as decimal(18,2)) as installment",
        "12 as installment_count",
    )
    ranked_df, shuffle_counts = shuffled(lambda: rank_anomalies(debts_df))
    rows_by_score = sorted(
        rows(ranked_df.selectExpr("-anomaly_score", "debt_id", "anomaly_rank"))
    )
    assert [row[2] for row in rows_by_score] == list(range(1, 601))
    assert shuffle_counts["debt_id"] <= 2 * 600 and not shuffle_counts["traits"]
