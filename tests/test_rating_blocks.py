"""Tests for partitioning ratings into blocks for the ALS solver."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, size

from playmart.operators import factors


def test_vectors_are_routed_once_per_block_and_block_count_scales_with_ratings(
    spark, monkeypatch
):
    user = col("id") % 2000
    item = floor(col("id") / 2000)
    ratings_df = spark.range(2000 * 10).withColumns(
        {"user": user, "user_part": user, "item": item, "rating": lit(1.0)}
    )
    monkeypatch.setattr(factors, "BLOCK_RATINGS", 1000)
    blocks = factors.RatingBlocks.of(ratings_df, "user", "item", confidence=2.0)
    assert blocks.count == max(20, spark.sparkContext.defaultParallelism)
    assert blocks.routes.agg(F.sum(size("blocks"))).first()[0] == 10 * blocks.count
    unsplit_df = blocks.lists.filter("is_whole")
    assert unsplit_df.agg(count("*"), F.sum(size("others"))).first() == (
        2000,
        2000 * 10,
    )
