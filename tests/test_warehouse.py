"""Tests for the star schema, features, genre imputation and the daily run."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, floor, lit
from playmart.operators import genres
from playmart.operators.tracks import get_latest_tracks
from playmart.plans.recommendations_sql import RECOMMEND_HYBRID
from playmart.schemas import AUDIO_COLUMNS
from playmart.sources.tables import InputTables
from tests.support import collect_sorted_rows, stop, table


def test_predicts_600_separable_genres_correctly(spark):
    genre = col("id") % 600
    unit_range_columns = [
        name for name in AUDIO_COLUMNS if name not in ("loudness", "tempo")
    ]
    features = dict.fromkeys(AUDIO_COLUMNS, lit(0.0))
    features |= {
        name: floor(genre / 3**i) % 3 / 2 for i, name in enumerate(unit_range_columns)
    }
    labels = {"track_id": col("id").cast("string"), "genre": genre.cast("string")}
    predictions_df = genres.predict_genres(
        spark.range(3000).withColumns(features | labels)
    )
    assert genres.compute_holdout_accuracy(predictions_df).first().accuracy == 1


def test_genre_prediction_has_no_label_leakage(spark, small_dir):
    tracks_df = get_latest_tracks(InputTables(spark, small_dir)["raw_tracks"])
    predictions_df = genres.predict_genres(
        tracks_df.withColumn("genre", col("track_id"))
    )
    assert all(
        prediction not in (None, genre)
        for _, genre, prediction, _ in collect_sorted_rows(predictions_df)
    )


def test_predicted_genre_is_null_only_without_training_labels(spark):
    def predict(*labels: str | None) -> list[str | None]:
        rows = [{"track_id": str(n), "genre": label} for n, label in enumerate(labels)]
        result = genres.predict_genres(table(spark, "raw_tracks", rows))
        return [
            prediction
            for _, prediction in collect_sorted_rows(
                result, "track_id", "predicted_genre"
            )
        ]

    assert predict(None, " ") == [None, None]
    assert predict("pop", "jazz") == ["jazz", "pop"]
    assert predict("pop", *[None] * 9) == [None, *["pop"] * 9]
