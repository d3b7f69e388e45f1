"""Tests that vectors, which do not compress, are shuffled directly to the tasks that use them."""

from playmart.operators import factors
from tests.support import sum_shuffle_metric


def test_only_initial_factors_need_extra_shuffle_for_block_routing(
    spark, configure, monkeypatch
):
    def record_shuffles(df, original_step=factors.finished_step):
        if "values" in df.columns:
            extra_shuffle_records.append(
                sum_shuffle_metric(df, "vector")
                - sum_shuffle_metric(df, "vector", "block")
            )
        return original_step(df)

    extra_shuffle_records = []
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(factors, "finished_step", record_shuffles)
    playcounts_df = spark.range(100).selectExpr(
        "id % 20 user_id", "id % 13 track_id", "1 playcount"
    )
    factors.train(playcounts_df, factors.FactorSettings(rank=2, iterations=2))
    assert extra_shuffle_records == [20, 0, 0, 0]
