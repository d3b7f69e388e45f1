"""Persistent staging table that holds unmodified data before it is loaded into the raw layer."""

import logging
import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    lit,
    octet_length,
    posexplode,
    when,
)

from playmart.errors import DataCheckError
from playmart.operators.file_checks import is_empty_data_file, record_count
from playmart.operators.staging import (
    MAX_FILE_NAME_LENGTH,
    STAGING_COLUMNS,
    apply_changes,
    find_mismatched_ids,
    is_name_too_long,
    compute_net_changes,
    reconcile_copy,
    with_serial_ids,
)
from playmart.schemas import TABLE_SCHEMAS
from playmart.session import checkpoint, checkpoint_to_parquet
from playmart.sources.versioned import VersionedTable, publish

logger = logging.getLogger(__name__)

IDS_PER_PARTITION = 50_000_000
_MAX_PARTITIONS = 4096


def _id_partition_expr(ids_per_part: int) -> str:
    return f"pmod(id div {ids_per_part}, {_MAX_PARTITIONS})"


class StagingTable:
    """Table of ``id``, ``data_content``, ``file_name`` and ``loaded_at``, with serial ids.

    Every write is atomic. Each commit records the highest id ever issued, so deleted ids are never
    reused, and the applied change ids, so reruns are idempotent and late-arriving changes are not
    lost. The table is partitioned by id range: appends rewrite nothing, and updates and deletes
    rewrite only the affected partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, ids_per_part: int = IDS_PER_PARTITION
    ):
        self.spark = spark
        self._table = VersionedTable(spark, path, _id_partition_expr(ids_per_part))

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "StagingTable":
        """Return the table shared by all staging jobs that use this output folder."""
        return cls(spark, f"{folder}/staging")

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._table.exists()

    def create_if_absent(self, df: DataFrame | None = None) -> "StagingTable":
        """Create the table, empty or as a copy of ``df``. Does nothing if it already exists."""
        if not self.exists():
            if df is None:
                df = self.spark.createDataFrame([], TABLE_SCHEMAS["raw_data"])
            max_id = df.agg(F.max("id")).first()[0]
            self._table.replace(df.select(*STAGING_COLUMNS), last_id=max_id or 0)
        return self

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._table.read()

    def count(self) -> int:
        """Return the row count. Raises if the table cannot be read."""
        return self.read().count()

    def last_id(self) -> int:
        """Return the highest id ever issued."""
        return self._table.properties()["last_id"]

    def append(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        loaded_at: datetime,
        **properties: object,
    ) -> DataFrame:
        """Append ``df`` with ids assigned by ``with_serial_ids``, and return the inserted rows.

        Raises ``DataCheckError`` without writing if any file name is too long. ``properties``
        are committed together with the rows.
        """
        inserted_df, last_id = self._with_ids(df, order_by, loaded_at)
        self._table.append(
            inserted_df.select(*STAGING_COLUMNS), last_id=last_id, **properties
        )
        return inserted_df

    def insert(
        self, changes: DataFrame, rejects_path: str, loaded_at: datetime
    ) -> DataFrame:
        """Append the inserts from ``changes`` in order, and return them with their ids.

        Previously applied inserts are skipped, so reruns are idempotent. Rows whose file name is
        too long are published to ``rejects_path`` without consuming an id.
        """
        inserts = changes.filter(col("change_type") == "insert")
        inserts = inserts.select("change_id", "data_content", "file_name").distinct()
        is_rejected = is_name_too_long("file_name")
        publish(
            inserts.filter(is_rejected).withColumn("reason", lit("long_name")),
            rejects_path,
        )

        pending_df = self._pending(inserts.filter(~is_rejected))
        applied_dirs = self._done_after(pending_df)
        inserted_df = self.append(
            pending_df, ["change_id"], loaded_at, done_changes=applied_dirs
        )
        return inserted_df.select("change_id", *STAGING_COLUMNS)

    def apply(self, changes: DataFrame) -> DataFrame:
        """Apply pending updates and deletes, and return their ``compute_net_changes`` result.

        A late-arriving update is superseded by any newer update to the same row in ``changes``,
        whether or not that one has already been applied.
        """
        change_type = col("change_type")
        changes = changes.select("change_id", change_type, "target_id", "data_content")
        candidates_df = pending_df = self._pending(
            changes.filter(change_type != "insert")
        )
        if self._done_folders():
            conflicts_df = changes.filter(change_type == "update").join(
                pending_df, "target_id", "left_semi"
            )
            candidates_df = pending_df.unionByName(conflicts_df)
        net_changes = checkpoint(compute_net_changes(candidates_df))
        partitions = self._table.parts_of(net_changes)
        merged_df = apply_changes(self._table.read(partitions), net_changes)
        self._table.replace(
            merged_df, partitions, done_changes=self._done_after(pending_df)
        )
        logger.info("the staging table now has %d rows", self.count())
        return net_changes

    def run_cycle(
        self, df: DataFrame, order_by: str, new_content: str, loaded_at: datetime
    ) -> int:
        """Insert ``df``, update the lowest id and delete the highest, all in a single commit.

        This exercises every table operation. Returns the resulting row count.
        """
        logger.info("the staging table is readable and has %d rows", self.count())
        inserted_df, last_id = self._with_ids(df, [order_by], loaded_at)
        inserted_df = inserted_df.select(*STAGING_COLUMNS)
        id_bounds = (
            self.read()
            .unionByName(inserted_df)
            .agg(array(F.min("id"), F.max("id")).alias("ids"))
        )
        changes = id_bounds.select(
            posexplode("ids").alias("change_id", "target_id")
        ).withColumns(
            {
                "change_type": get(lit(["update", "delete"]), col("change_id")),
                "data_content": lit(new_content),
            }
        )
        net_changes = checkpoint(compute_net_changes(changes))
        partitions = self._table.parts_of(net_changes)
        merged_df = apply_changes(
            self._table.read(partitions).unionByName(inserted_df), net_changes
        )
        self._table.replace(merged_df, partitions, last_id=last_id)
        return self.count()

    def _pending(self, changes: DataFrame) -> DataFrame:
        """Return the ``changes`` that have not been applied yet."""
        paths = [f"{self._table.path}/{name}" for name in self._done_folders()]
        applied_df = self.spark.read.schema("change_id BIGINT").parquet(*paths)
        return (
            checkpoint_to_parquet(changes.join(applied_df, "change_id", "left_anti"))
            if paths
            else changes
        )

    def _done_folders(self) -> list[str]:
        return self._table.properties().get("done_changes", [])

    def _done_after(self, changes: DataFrame) -> list[str]:
        """Write the ids of ``changes`` and return the updated list of applied-change folders.

        The changes only count as applied once a table version is committed with that list.
        """
        folder = f"done_changes/{uuid.uuid4().hex}"
        change_ids = changes.select(col("change_id").cast("long"))
        change_ids.write.parquet(f"{self._table.path}/{folder}")
        return [*self._done_folders(), folder]

    def _with_ids(
        self, df: DataFrame, order_by: Sequence[str], loaded_at: datetime
    ) -> tuple[DataFrame, int]:
        row_count, long_name_count = df.agg(
            F.count("*"), count_if(is_name_too_long("file_name"))
        ).first()
        if long_name_count:
            raise DataCheckError(
                f"{long_name_count} file names exceed {MAX_FILE_NAME_LENGTH} characters"
            )
        last_id = self.last_id()
        return with_serial_ids(df, order_by, last_id, loaded_at), last_id + row_count


def stored_rows(spark: SparkSession, folder: str | None) -> DataFrame | None:
    """Read the staging table in an output folder, or return None if it does not exist."""
    table = folder and StagingTable.in_folder(spark, folder)
    return table.read() if table and table.exists() else None


def stage_files(
    table: StagingTable, files: DataFrame, quarantine_path: str, loaded_at: datetime
) -> DataFrame:
    """Stage new valid files in landing order, and return every file's ``outcome``.

    Files with a ``long_name`` or ``invalid`` content are published to ``quarantine_path``. Files
    that are already staged are looked up in the table itself, so reruns are idempotent.
    """
    existing_df = table.read().select(
        col("file_name").alias("file_path"), lit(True).alias("known")
    )
    is_invalid = is_empty_data_file(record_count())
    reject_reason = when(is_name_too_long("file_path"), "long_name").when(
        is_invalid, "invalid"
    )
    outcome = coalesce(when(col("known"), "already_staged"), "verdict", lit("staged"))
    outcomes_df = checkpoint_to_parquet(
        files.select("file_path", reject_reason.alias("verdict"))
        .join(existing_df.distinct(), "file_path", "left")
        .select("file_path", outcome.alias("outcome"))
    )

    def filter_by_outcome(*outcomes: str) -> DataFrame:
        matching_df = outcomes_df.filter(col("outcome").isin(*outcomes))
        return files.select("file_path", "content", "landed_at").join(
            matching_df, "file_path"
        )

    rejected_df = filter_by_outcome("long_name", "invalid").withColumnRenamed(
        "outcome", "reason"
    )
    publish(rejected_df.drop("landed_at"), quarantine_path)
    previous_id = table.last_id()
    valid_df = (
        filter_by_outcome("staged")
        .drop("outcome")
        .toDF("file_name", "data_content", "landed_at")
    )
    table.append(valid_df, ["landed_at", "file_name"], loaded_at)
    inserted_df = table.read().filter(col("id") > previous_id)
    staged_df = inserted_df.select(
        col("file_name").alias("file_path"),
        col("id").alias("staged_id"),
        octet_length("data_content").cast("long").alias("staged_bytes"),
    )
    return outcomes_df.join(staged_df, "file_path", "left")


def copy_to_raw(source: DataFrame, path: str) -> DataFrame:
    """Append staging rows whose ids are missing from the raw table at ``path``, then reconcile.

    Returns the reconciliation report by load day. Raises ``DataCheckError`` on any mismatch.
    """
    target = VersionedTable(source.sparkSession, path)
    new_rows = source
    if target.exists():
        # Usually few ids are missing, so they are broadcast and the content is not shuffled.
        missing_ids = checkpoint_to_parquet(
            source.select("id").join(target.read(), "id", "left_anti")
        )
        new_rows = source.join(missing_ids, "id", "left_semi")
    target.append(new_rows)
    return _reconcile_tables(source, target)


def mirror_to_raw(source: DataFrame, path: str) -> DataFrame:
    """Like ``copy_to_raw``, but also propagate updates and deletes.

    Only the id-range partitions that differ between source and target are rewritten.
    """
    target = VersionedTable(
        source.sparkSession, path, _id_partition_expr(IDS_PER_PARTITION)
    )
    if not target.exists():
        target.replace(source)
    elif partitions := target.parts_of(find_mismatched_ids(source, target.read())):
        target.replace(target.within(source, partitions), partitions)
    return _reconcile_tables(source, target)


def _reconcile_tables(source: DataFrame, target: VersionedTable) -> DataFrame:
    report = checkpoint(reconcile_copy(source, target.read()))
    if mismatch := report.filter(~col("is_matched")).first():
        raise DataCheckError(
            f"the raw copy differs from the staging table on {mismatch.load_day}"
        )
    return report
