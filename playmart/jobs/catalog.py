"""The persisted track catalog, loaded incrementally from CSV files of new releases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from playmart.operators.file_records import (
    CATALOG_FIELDS,
    validate_csv_rows,
    get_rejected_records,
)
from playmart.operators.ranking import numbered
from playmart.session import checkpoint_to_parquet
from playmart.sources.versioned import VersionedTable


class Catalog:
    """The ``raw_tracks`` table in an output directory, with each ingested row's ``source_file``.

    The table is append-only with increasing ids, so a track's latest row is its current version.
    The catalog and its quarantine both skip files they already contain, so loads are idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._rows = VersionedTable(spark, f"{folder}/raw_tracks")
        self._quarantine = VersionedTable(spark, f"{folder}/release_quarantine")

    def create_if_absent(self, raw_tracks: DataFrame) -> "Catalog":
        """Initialize the catalog from ``raw_tracks`` if it does not already exist."""
        if not self._rows.exists():
            initial_df = raw_tracks.withColumn("source_file", lit(None).cast("string"))
            self._rows.replace(
                initial_df, last_id=raw_tracks.agg(F.max("row_id")).first()[0] or 0
            )
        return self

    def read(self) -> DataFrame:
        """Return all rows, including superseded versions."""
        return self._rows.read()

    def load(self, records: DataFrame) -> None:
        """Append valid CSV ``records`` from new files in ``landed_at``, path and position order."""
        loaded_files = (
            self.read()
            .select(col("source_file").alias("file_path"))
            .dropna()
            .distinct()
        )
        new_records = records.join(loaded_files, "file_path", "left_anti")
        validated_df = checkpoint_to_parquet(
            validate_csv_rows(new_records, CATALOG_FIELDS, "landed_at")
        )

        rejected_df = get_rejected_records(validated_df)
        if self._quarantine.exists():
            quarantined_files = self._quarantine.read().select("file_path").distinct()
            rejected_df = rejected_df.join(quarantined_files, "file_path", "left_anti")
        self._quarantine.append(rejected_df)

        accepted_df = validated_df.filter(isnull("rejection"))
        last_id = self._rows.properties()["last_id"]
        if row_count := accepted_df.count():
            numbered_df = numbered(
                accepted_df, [], ["landed_at", "file_path", "place"], "row_id"
            )
            column_exprs = {
                "row_id": col("row_id") + last_id,
                "release_date": col("release_date").cast("string"),
                "source_file": col("file_path"),
            }
            output_df = numbered_df.withColumns(column_exprs).select(
                *self.read().columns
            )
            self._rows.append(output_df, last_id=last_id + row_count)
