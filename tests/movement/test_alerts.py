from evenkeel.streaming.indicators import first_breaches
from tests.support import assert_rows_equal


def test_alerts_shuffle_debts_once_and_aggregate_by_capture_time(spark, shuffled):
    regular_df = spark.range(900).selectExpr(
        "concat('P', id div 3) as person_id", "concat('day ', id % 3) captured_at"
    )
    hot_key_df = spark.range(60).selectExpr(
        "'all' as person_id", "concat('day ', id % 3) as captured_at"
    )
    debts_df = regular_df.union(hot_key_df).selectExpr(
        "*", "cast(10 as decimal(18,2)) as installment"
    )
    capacities_df = spark.sql(
        "select col1 as person_id, cast(col2 as decimal(18,2)) as capacity "
        "from values ('all', 215), ('P1', 10), ('P2', 30), ('P3', 0), ('no debts', 0)"
    )
    alerts_df, shuffle_counts = shuffled(
        lambda: first_breaches(debts_df, capacities_df)
    )
    assert_rows_equal(
        alerts_df,
        [
            ("all", 215, "day 1", 400, 40, 600),
            ("P1", 10, "day 1", 20, 2, 30),
            ("P3", 0, "day 0", 10, 1, 30),
        ],
    )
    assert shuffle_counts["captured_at"] < 1200
