"""JSON and CSV output for downstream systems: timestamped snapshots and fixed-name exports.

Each output is a directory of UTF-8 part files, written and read in parallel. JSON is written as
JSON Lines, with null fields preserved, non-ASCII text unescaped and microsecond timestamps.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from playmart.errors import DataCheckError
from playmart.functions.csv_text import format_csv_record
from playmart.sources.filesystem import FileSystem, temp_path_for

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_EXPORT_FILE_PREFIXES = ("part-", "_SUCCESS", "_temporary")
# monotonically_increasing_id stores a row's offset within its partition in the low 33 bits.
_PARTITION_OFFSET_MASK = 2**33 - 1
_UNBOUNDED_PARTITIONS = 2**31 - 1


def snapshot_path(folder: str, dataset: str, epoch: int) -> str:
    """Return the path of the ``dataset`` snapshot taken at ``epoch`` (Unix seconds)."""
    return f"{folder}/{_validate_name(dataset)}/snapshot_epoch={epoch}"


def write_snapshot(rows: DataFrame, folder: str, dataset: str, epoch: int) -> DataFrame:
    """Write ``rows`` as a JSON snapshot alongside earlier ones and read it back.

    Snapshots are atomic and immutable. Rewriting the same rows is a no-op, and writing different
    rows under the same epoch raises ``DataCheckError``.
    """
    spark = rows.sparkSession
    path = snapshot_path(folder, dataset, epoch)
    fs = FileSystem(spark, path)
    if fs.exists(path):
        incoming_df = rows.select(to_json(struct("*"), _JSON_OPTIONS).alias("value"))
        if _checksum(incoming_df) != _checksum(spark.read.text(path)):
            raise DataCheckError(
                f"{path} already holds other rows; save these under a later time"
            )
    else:
        temp_path = temp_path_for(path)
        rows.write.options(**_JSON_OPTIONS).json(temp_path)
        fs.rename(temp_path, path)
    return read_json(spark, path, rows.schema)


def read_snapshots(
    spark: SparkSession, folder: str, dataset: str, schema: StructType
) -> DataFrame:
    """Read all snapshots of ``dataset``. Filtering on ``snapshot_epoch`` prunes partitions."""
    schema_with_epoch = StructType(list(schema)).add("snapshot_epoch", "long")
    return read_json(spark, f"{folder}/{dataset}", schema_with_epoch)


def write_json(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Export ``rows`` as ``<name>.json``, overwriting any previous export, and read them back."""
    path = _resolve_export_path(rows.sparkSession, folder, f"{name}.json")
    rows.write.mode("overwrite").options(**_JSON_OPTIONS).json(path)
    return read_json(rows.sparkSession, path, rows.schema)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON Lines with an explicit schema, failing on malformed records."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def write_csv(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Export ``rows`` as ``<name>.csv``, overwriting any previous export, and read them back.

    Every part file has a header, doubled quotes and CRLF record terminators. Nulls and empty
    strings are both written as empty fields. Empty input raises ``ValueError`` and leaves the
    previous export intact.

    This uses the text writer because Spark's CSV writer, given a CRLF line separator, also converts
    every LF inside a value to CRLF. The part files therefore have a ``.txt`` extension.
    """
    if rows.isEmpty():
        raise ValueError(f"refusing to export {name} without rows")
    spark = rows.sparkSession
    path = _resolve_export_path(spark, folder, f"{name}.csv")
    header = concat(
        format_csv_record([lit(column) for column in rows.columns]), lit("\r\n")
    )
    is_first_row = monotonically_increasing_id().bitwiseAND(_PARTITION_OFFSET_MASK) == 0
    string_df = rows.select(
        *[_cast_to_string(field).alias(field.name) for field in rows.schema]
    )
    # This coalesce merges no partitions. It stops Catalyst from assigning row IDs to a local
    # relation before it is split into partitions.
    string_df = string_df.coalesce(_UNBOUNDED_PARTITIONS)
    record = format_csv_record([string_df[column] for column in string_df.columns])
    lines_df = string_df.select(
        concat(when(is_first_row, header).otherwise(""), record)
    )
    lines_df.write.mode("overwrite").options(lineSep="\r\n", maxRecordsPerFile=0).text(
        path
    )
    return read_csv(spark, path, rows.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read ``write_csv`` output with an explicit schema, failing on invalid headers or records."""
    reader = spark.read.schema(schema).options(mode="FAILFAST", enforceSchema=False)
    return reader.csv(path, header=True, escape='"', multiLine=True, lineSep="\r\n")


def _checksum(df: DataFrame) -> tuple:
    """Return an order-independent checksum: the line count and the sum of the line hashes."""
    return tuple(
        df.agg(count("*"), F.sum(xxhash64("value").cast("decimal(28)"))).first()
    )


def _cast_to_string(field: StructField) -> Column:
    string_col = col(field.name).cast("string")
    is_timestamp = isinstance(field.dataType, TimestampNTZType)
    return replace(string_col, lit(" "), lit("T")) if is_timestamp else string_col


def _validate_name(name: str) -> str:
    if not name or "/" in name or name.startswith((".", "_")):
        raise ValueError(f"{name!r} is not a plain, visible file name")
    return name


def _resolve_export_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the export path, raising if it contains anything other than a previous export."""
    path = f"{folder}/{_validate_name(name)}"
    entries = FileSystem(spark, path).names(path)
    if not all(entry.startswith(_EXPORT_FILE_PREFIXES) for entry in entries):
        raise FileExistsError(f"{path} exists and is not an earlier export")
    return path
