"""Spark session configuration and checkpoint helpers for truncating long lineages."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from playmart.sources.filesystem import FileSystem

# Settings the operators depend on. All of these can be set at runtime.
REQUIRED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # RFC 8259 allows duplicate keys in an object; the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Applied unless already set on the session. Many stages compute or write far more than they read,
# so small shuffles should still be spread across cores. Large shuffles are unaffected.
PREFERRED_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k"}

# Applied only to sessions created by build_session.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Spark explains the plan after every stage even with the UI off; simple mode is cheaper.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams and loops rerun the same stages; the default cache size would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session on the ``spark-submit`` master, or locally with ``local_cores`` threads."""
    conf = dict(_STARTUP_SETTINGS)
    if local_cores:
        conf["spark.master"] = f"local[{local_cores}]"
        conf["spark.sql.shuffle.partitions"] = str(local_cores)
    conf.update(settings or {})
    return prepare(
        SparkSession.builder.appName("playmart").config(map=conf).getOrCreate()
    )


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the required and preferred settings to a session, including one created externally."""
    # One listing task per core is enough; the default starts one per directory.
    listing_parallelism = str(get_task_count(spark))
    preferred = {
        **PREFERRED_SETTINGS,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism,
    }
    unset = {
        name: value
        for name, value in preferred.items()
        if not spark.conf.get(name, None)
    }
    for name, value in {**unset, **REQUIRED_SETTINGS}.items():
        spark.conf.set(name, value)
    return spark


@contextmanager
def with_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def shuffle_file_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each query's shuffle files are deleted as soon as it finishes."""
    return with_setting(spark, _SHUFFLE_CLEANUP_CONF, "true")


def get_task_count(spark: SparkSession) -> int:
    """Return the partition count for a compute-heavy stage that must not be coalesced."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="playmart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/playmart/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame, **options: object) -> DataFrame:
    """Checkpoint ``rows`` as Parquet with ``options``, giving the planner accurate size statistics.

    Use this where size determines whether a join is broadcast, and in loops, where the size
    estimates inherited by regular checkpoints would grow without bound.
    """
    return _written(rows, new_scratch_path(rows.sparkSession, "table"), options)


def _written(rows: DataFrame, path: str, options: Mapping[str, object]) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def finished_step(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint_to_parquet``, but compress with zstd and delete the step's shuffle files.

    Spark otherwise keeps shuffle files until the next garbage collection, so they accumulate over
    a long job. Row groups are kept small to support multi-megabyte rows.
    """
    return _materialize_step(rows, new_scratch_path(rows.sparkSession, "table"))


def _materialize_step(rows: DataFrame, path: str) -> DataFrame:
    parquet_options = {
        "parquet.block.size": 8 << 20,
        "parquet.page.size.row.check.min": 1,
    }
    with shuffle_file_cleanup(rows.sparkSession):
        return _written(rows, path, {"compression": "zstd", **parquet_options})


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of ``finished_step`` whose tables are deleted when the context exits."""
    parent_dir = f"{get_shared_dir(spark)}/playmart"
    with FileSystem(spark, parent_dir).passing_folder(parent_dir) as temp_dir:
        yield lambda rows: _materialize_step(rows, f"{temp_dir}/{uuid.uuid4().hex}")
