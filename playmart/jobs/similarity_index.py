"""Persistent audio similarity index that upserts tracks incrementally, without a rebuild."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, isnotnull, isnull, lit

from playmart.functions.numbers import has_direction
from playmart.operators.cell_tree import CellTree
from playmart.operators.features import FEATURE_COLUMNS, audio_scaling, scaled_features
from playmart.operators.joins import union_all
from playmart.operators.nearest import (
    CELL_SIZE,
    fitting_cell_size,
    most_similar_in_cells,
)
from playmart.operators.tracks import get_latest_tracks
from playmart.schemas import AUDIO_COLUMNS
from playmart.session import checkpoint_to_parquet
from playmart.sources.versioned import VersionedTable

_SEARCH_RESULT_SCHEMA = "query_id STRING, rank BIGINT, item_id STRING, score DOUBLE"
_NO_BRANCH = -1


class SimilarityIndex:
    """Track feature vectors assigned to ``CellTree`` cells and partitioned by tree branch.

    The initial load fits the scaling and the tree. Later loads assign tracks to existing cells and
    rewrite only the branches containing superseded rows. Search remains exact under data drift and
    reads only candidate branches. To refit, load into a new folder.

    Each load is published as a single version, so a failed load leaves the previous index in use.
    """

    def __init__(self, spark: SparkSession, folder: str, cell_size: int = CELL_SIZE):
        self._spark, self._cell_size = spark, cell_size
        self._tracks = VersionedTable(spark, f"{folder}/similarity_index", "branch")

    def load(self, raw_tracks: DataFrame) -> None:
        """Upsert catalog rows, ignoring any that are not newer than the track's stored row."""
        tracks = get_latest_tracks(
            raw_tracks.select("track_id", "row_id", *AUDIO_COLUMNS)
        )
        if not self._tracks.exists():
            self._build(checkpoint_to_parquet(tracks))
            return
        existing_df = self._tracks.read().select(
            "track_id", col("row_id").alias("known"), "branch"
        )
        existing_df = existing_df.join(
            raw_tracks.select("track_id"), "track_id", "left_semi"
        )
        is_newer = isnull("known") | (col("row_id") > col("known"))
        upserts_df = checkpoint_to_parquet(
            tracks.join(existing_df, "track_id", "left").filter(is_newer)
        )
        if upserts_df.isEmpty():
            return
        stale_branches = self._tracks.parts_of(upserts_df.filter(isnotnull("branch")))
        unchanged_df = self._tracks.read(stale_branches).join(
            upserts_df, "track_id", "left_anti"
        )
        vectors = _build_feature_vectors(
            upserts_df, self._tracks.properties()["scaling"]
        )
        self._tracks.replace(
            unchanged_df.unionByName(_assign_cells(vectors, self._tree())),
            stale_branches,
        )

    def most_similar(self, track_ids: DataFrame, k: int) -> DataFrame:
        """Search as in ``nearest.most_similar`` for each indexed track in a single column of ids."""
        if (tree := self._tree()) is None:
            return self._spark.createDataFrame([], _SEARCH_RESULT_SCHEMA)

        def read_candidates(cells: DataFrame) -> DataFrame:
            branches = self._tracks.parts_of(cells.withColumn("branch", tree.branch()))
            return self._tracks.read(branches).select("track_id", "vector", "cell")

        indexed_df = self._tracks.read().filter(col("branch") != _NO_BRANCH)
        queries_df = indexed_df.join(
            track_ids.toDF("track_id").distinct(), "track_id", "left_semi"
        )
        return most_similar_in_cells(
            queries_df.select("track_id", "vector"), tree, read_candidates, k
        )

    def _build(self, tracks: DataFrame) -> None:
        scaling = audio_scaling(tracks)
        tree = None
        tree_dir = None
        vectors = _build_feature_vectors(tracks, scaling)
        items = vectors.filter(has_direction("vector")).withColumnRenamed(
            "track_id", "item_id"
        )
        if item_count := items.count():
            tree, _ = CellTree.fit(
                items, item_count, fitting_cell_size(self._cell_size, item_count), 1.0
            )
            tree_dir = f"trees/{uuid.uuid4().hex}"
            tree.save(self._spark, f"{self._tracks.path}/{tree_dir}")
        self._tracks.replace(
            _assign_cells(vectors, tree), scaling=scaling, tree=tree_dir
        )

    def _tree(self) -> CellTree | None:
        """Load the stored tree, or return None if no audio column varied in the initial load."""
        tree_dir = self._tracks.at(self._tracks.version())[1]["tree"]
        return (
            CellTree.load(self._spark, f"{self._tracks.path}/{tree_dir}")
            if tree_dir
            else None
        )


def _build_feature_vectors(
    tracks: DataFrame, scaling: dict[str, list[float]]
) -> DataFrame:
    features = scaled_features(tracks, scaling, "row_id")
    return features.select(
        "track_id", "row_id", array(*FEATURE_COLUMNS).alias("vector")
    )


def _assign_cells(vectors: DataFrame, tree: CellTree | None) -> DataFrame:
    """Add ``cell`` and ``branch`` columns.

    Zero vectors are kept unassigned so that later loads still ignore older rows for those tracks.
    """
    unassigned_cols = {
        "cell": lit(None).cast("long"),
        "branch": lit(_NO_BRANCH).cast("long"),
    }
    if tree is None:
        return vectors.withColumns(unassigned_cols)
    assigned_df = tree.home_cells(vectors.filter(has_direction("vector")))
    unassigned_df = vectors.filter(~has_direction("vector")).withColumns(
        unassigned_cols
    )
    return union_all([assigned_df.withColumn("branch", tree.branch()), unassigned_df])
