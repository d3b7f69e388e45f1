"""Idempotent incremental loads that tolerate late, replayed and interrupted batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from playmart.functions.times import to_calendar_date
from playmart.operators.plays import get_track_plays
from playmart.session import checkpoint
from playmart.sources.insert_only import InsertOnlyTable
from playmart.sources.versioned import VersionedTable


class PlayLoader:
    """Loads numbered batches of polled listening history into a date-partitioned plays table.

    Late-arriving plays go to their event date's partition; partitions without new plays are not
    touched. Each completed batch is recorded with its counts. Replaying it inserts only new plays.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.plays = InsertOnlyTable(
            spark,
            f"{output_dir}/plays",
            """user_id BIGINT, track_id STRING, played_at TIMESTAMP_NTZ, batch_no INT,
               play_date DATE""",
            keys=["user_id", "track_id", "played_at"],
            partition_by=["play_date"],
            time="played_at",
        )
        self._progress = VersionedTable(spark, f"{output_dir}/progress", "batch_no")

    def finished_batches(self) -> list[int]:
        """Return the batch numbers of all completed loads."""
        return self._progress.properties().get("batches", [])

    def progress(self) -> DataFrame:
        """Return the ``offered``, ``inserted`` and ``stored_after`` counts per batch and date."""
        return self._progress.read()

    def load(self, history: DataFrame, batch_no: int) -> None:
        """Insert the plays from ``history`` that are not already in the table."""
        batches = list(dict.fromkeys([*self.finished_batches(), batch_no]))
        batches_through_current = batches[: batches.index(batch_no) + 1]
        derived_cols = {
            "batch_no": lit(batch_no),
            "play_date": to_calendar_date("played_at"),
        }
        incoming_df = checkpoint(get_track_plays(history).withColumns(derived_cols))
        self.plays.insert(incoming_df)
        # Count from the target table so the metrics stay correct when a batch is retried.
        stored_counts = (
            self.plays.read_partitions_of(incoming_df)
            .groupBy("play_date")
            .agg(
                count_if(col("batch_no") == batch_no).alias("inserted"),
                count_if(col("batch_no").isin(batches_through_current)).alias(
                    "stored_after"
                ),
            )
        )
        incoming_counts = incoming_df.groupBy("batch_no", "play_date").agg(
            count("*").alias("offered")
        )
        counts = incoming_counts.join(stored_counts, "play_date").select(
            *incoming_counts.columns, "inserted", "stored_after"
        )
        if batch_no in self.finished_batches():
            combined_counts = counts.unionByName(self._progress.read([str(batch_no)]))
            max_counts = combined_counts.groupBy("batch_no", "play_date").max(
                *counts.columns[2:]
            )
            counts = max_counts.toDF(*counts.columns)
        self._progress.replace(counts, [str(batch_no)], batches=batches)
