from evenkeel.operators.sampling import stratified_sample
from tests.support import rows, settings


def test_stratified_sample_shuffles_only_candidates_and_matches_unpruned_sample(
    spark, shuffled
):
    input_df = spark.range(6000).selectExpr(
        "case when id < 7 then 'small' when id % 2 = 0 then 'large' end as stratum",
        "if(id % 5 = 0, -1, id) as value",
    )
    sample_df, shuffle_counts = shuffled(
        lambda: stratified_sample(input_df, "stratum", 20)
    )
    assert shuffle_counts["value"] < 1500
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert rows(sample_df) == rows(stratified_sample(input_df, "stratum", 20))
