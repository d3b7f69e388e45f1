"""A merge-on-read table that keeps small upserts cheap regardless of table size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, when

from playmart.functions.columns import hash_bucket
from playmart.operators.ranking import latest_by
from playmart.session import checkpoint_to_parquet
from playmart.sources.key_filters import (
    ROW_GROUP_ROWS,
    bloom_filter_options,
    build_key_filter,
)
from playmart.sources.versioned import VersionedTable

# About a day of five-minute batches.
MERGES_PER_CYCLE = 256
ROWS_PER_PARTITION = 1 << 22


class UpsertTable:
    """A table holding the latest record for each non-null key.

    An existing row is replaced in full, and only by a strictly greater ``version``. The exception
    is the ``earliest`` columns, which keep the minimum value ever seen. Merges are atomic and
    idempotent: a failed merge leaves the previous table readable, and replaying a batch is a no-op.

    Base rows are hash-partitioned into buckets by key. A merge looks up its keys with
    ``key_filters`` and appends only the changed rows, as a delta partition with a negative ID. Once
    every ``cycle_merges`` merges, each bucket is compacted with the deltas, and is split if the
    buckets have outgrown ``part_rows``. The cycle length is fixed at table creation. The ``homes``
    and ``next_homes`` properties record the bucket counts before and after the current cycle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        version: Sequence[str],
        earliest: Sequence[str] = (),
        *,
        cycle_merges: int = MERGES_PER_CYCLE,
        part_rows: int = ROWS_PER_PARTITION,
        row_group_rows: int = ROW_GROUP_ROWS,
    ):
        parquet_options = bloom_filter_options(key, row_group_rows)
        self._table = VersionedTable(
            spark, path, "_part", sort_by=[key], options=parquet_options
        )
        self._key = key
        self._version = version
        self._earliest = earliest
        self._cycle_merges = cycle_merges
        self._part_rows = part_rows
        self._row_group_rows = row_group_rows

    def read(self) -> DataFrame:
        """Return the current rows. Only the delta partitions need deduplicating by key."""
        delta_parts = [part for part in self._table.parts() if int(part) < 0]
        base_df = self._table.read(set(self._table.parts()) - set(delta_parts))
        delta_df = latest_by(self._table.read(delta_parts), [self._key], ["_merge"])
        unchanged_df = base_df.join(delta_df, self._key, "left_anti")
        return unchanged_df.unionByName(delta_df).drop("_merge", "_part")

    def find(self, keys_df: DataFrame) -> DataFrame:
        """Look up the current rows for the keys in ``keys_df``."""
        return latest_by(self._versions_of(keys_df), [self._key], ["_merge"]).drop(
            "_merge"
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert ``batch_df``, inserting new keys and updating those with a newer version."""
        state = dict(self._table.properties())
        state["merges"] = merge_id = state.get("merges", 0) + 1
        df = batch_df.withColumn("_merge", lit(merge_id))
        if merge_id == 1:
            state["stored_rows"] = batch_df.count()
            num_buckets = self._parts_for(state["stored_rows"])
            state |= {
                "cycle": self._cycle_merges,
                "homes": num_buckets,
                "next_homes": num_buckets,
            }
            base_df = self._changes(df, merge_id).withColumn(
                "_part", self._part_among(num_buckets)
            )
            self._table.append(base_df, **state)
            return
        delta_df = checkpoint_to_parquet(
            self._changes(df.unionByName(self._versions_of(batch_df)), merge_id)
        )
        if changed_count := delta_df.count():
            state["stored_rows"] += changed_count
            self._publish(delta_df.withColumn("_part", lit(-merge_id)), state)

    def _versions_of(self, keys_df: DataFrame) -> DataFrame:
        """Return all stored rows for the keys, using a full scan for many keys or a tiny table."""
        can_skip_row_groups = (
            self._table.properties()["stored_rows"] > self._row_group_rows
        )
        if not (
            key_filter := can_skip_row_groups and build_key_filter(keys_df, self._key)
        ):
            matched_df = self._table.read().join(
                keys_df.select(self._key), self._key, "left_semi"
            )
            return matched_df.drop("_part")
        bucket_counts = [
            self._table.properties()[name] for name in ("homes", "next_homes")
        ]
        buckets = {
            key_hash % count
            for key_hash in key_filter.hashes
            for count in bucket_counts
        }
        parts = [
            part
            for part in self._table.parts()
            if int(part) < 0 or int(part) in buckets
        ]
        return self._table.read(parts).filter(key_filter.predicate).drop("_part")

    def _changes(self, df: DataFrame, merge_id: int) -> DataFrame:
        """Return the new row for each key in ``df`` that merge ``merge_id`` inserts or updates."""
        # Break version ties in favor of the latest stored row; incoming rows get a null and lose.
        stored_merge_id = nullif(col("_merge"), lit(merge_id))
        is_changed = col("_merge") == merge_id
        min_aggs = []
        for name in self._earliest:
            stored_min = F.min(when(stored_merge_id.isNotNull(), col(name)))
            min_aggs += [
                F.min(name).alias(f"_least_{name}"),
                stored_min.alias(f"_before_{name}"),
            ]
            is_changed |= ~col(f"_least_{name}").eqNullSafe(col(f"_before_{name}"))
        merged_df = latest_by(
            df, [self._key], [*self._version, stored_merge_id], *min_aggs
        ).filter(is_changed)
        min_values = {name: col(f"_least_{name}") for name in self._earliest}
        return merged_df.withColumns(min_values | {"_merge": lit(merge_id)}).select(
            *df.columns
        )

    def _publish(self, delta_df: DataFrame, state: dict[str, int]) -> None:
        """Append ``delta_df`` and compact the buckets that are due, in a single commit."""
        merge_id = state["merges"]
        cycle_len = state["cycle"]
        if not (step := (merge_id - 1) % cycle_len):
            state["homes"] = state["next_homes"]
            state["stored_rows"] = self._table.read().count()
            state["next_homes"] = max(
                state["homes"], self._parts_for(state["stored_rows"])
            )
        num_buckets = state["homes"]
        due_buckets = range(
            step * num_buckets // cycle_len, (step + 1) * num_buckets // cycle_len
        )
        delta_parts = [part for part in self._table.parts() if int(part) < 0]
        output_df = delta_df
        replaced_parts = [str(bucket) for bucket in due_buckets]
        if due_buckets:
            df = self._table.read([*replaced_parts, *delta_parts]).unionByName(delta_df)
            df = df.filter(
                self._part_among(num_buckets).between(due_buckets[0], due_buckets[-1])
            )
            compacted_df = latest_by(df, [self._key], ["_merge"])
            new_bucket = self._part_among(state["next_homes"])
            output_df = delta_df.unionByName(
                compacted_df.withColumn("_part", new_bucket)
            )
        if step == cycle_len - 1:
            # Every bucket now includes the deltas up to this cycle's first compaction.
            compacted_through = merge_id - step + (cycle_len - 1) // num_buckets
            replaced_parts += [
                part for part in delta_parts if -int(part) <= compacted_through
            ]
            output_df = output_df.filter(~col("_part").between(-compacted_through, -1))
        self._table.replace(output_df, replaced_parts, **state)

    def _part_among(self, num_buckets: int) -> Column:
        return hash_bucket(self._key, lit(num_buckets))

    def _parts_for(self, row_count: int) -> int:
        """Return a power-of-two bucket count, so splits never mix rows from different buckets."""
        return 1 << (max(row_count - 1, 0) // self._part_rows).bit_length()
