"""Tests for streaming with restarts, failed batches, late data and varying micro-batch boundaries."""

from datetime import date, datetime

import pytest
from playmart.plans import recommendations
from playmart.schemas import TABLE_SCHEMAS
from playmart.streaming import feeds
from tests.support import collect_sorted_rows, stop, table


def _make_history(spark, *plays: tuple[int, str, datetime]):
    rows = [
        {
            "history_id": history_id,
            "user_id": user,
            "track_id": track,
            "played_at": played_at,
        }
        for history_id, (user, track, played_at) in enumerate(plays)
    ]
    return table(spark, "user_history", rows)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends plays, then runs the stream from its checkpoint until caught up."""

    def append_and_process(sink: feeds.Sink, *plays: tuple[int, str, datetime]) -> None:
        source_dir = str(tmp_path / "inbox")
        _make_history(spark, *plays).write.mode("append").parquet(source_dir)
        stream_df = feeds.read_file_stream(
            spark, source_dir, TABLE_SCHEMAS["user_history"]
        )
        feeds.start(
            stream_df, sink, str(tmp_path / "progress"), interval=None
        ).awaitTermination()

    return append_and_process


def test_replay_delivers_each_row_exactly_once_in_arrival_order(spark, small_dir):
    history_df = spark.read.parquet(f"{small_dir}/user_history.parquet")
    batches = []
    feeds.replay(
        history_df,
        "fetched_at",
        lambda batch_df: batches.append(collect_sorted_rows(batch_df, "fetched_at")),
        4,
    )
    assert len(batches) == 4
    assert [row for batch in batches for row in batch] == collect_sorted_rows(
        history_df, "fetched_at"
    )
