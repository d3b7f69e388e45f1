"""Read landing directories as whole files, like ``landed_files``, or as individual records."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
    when,
)

from playmart.functions.csv_text import format_csv_record
from playmart.functions.text import has_text, trimmed
from playmart.functions.times import to_utc_ntz
from playmart.operators.joins import union_all
from playmart.session import prepare, checkpoint_to_parquet
from playmart.sources.filesystem import FileSystem

# Matches an export or snapshot part file, capturing the output name and its format or epoch.
_PART_FILE_PATTERN = r"\A(.+?)(?:\.(json|csv)|/snapshot_epoch=(\d+))/part-[^/]*\z"
_HIDDEN_FILES_GLOB = "[._]*.{json,csv}"
# The CSV reader preallocates this many fields and fails the job if a record has more.
_MAX_CSV_COLUMNS = 1 << 18


def read_landing_folder(
    spark: SparkSession, directory: str, suffix: str = ""
) -> DataFrame:
    """Read all files under ``directory`` whose ``logical_path`` ends in ``suffix``, even if empty.

    ``file_path`` is always the physical path. The part files of an export or snapshot share a
    single ``logical_path``, such as ``users.json`` or ``<dataset>_<epoch>.json``, and their JSON
    Lines content is converted to a JSON array.

    Spark cannot read files whose names start with a dot or an underscore. Such JSON and CSV files
    get a null ``content`` so that data checks report them. Files are read whole, and any file over
    2 GB fails the job.
    """
    df, skipped_df = _files(spark, directory, suffix)
    return union_all(
        [df.withColumn("content", _normalize_content(col("content"))), skipped_df]
    )


def read_landing_chunks(
    spark: SparkSession, directory: str, suffix: str = ""
) -> DataFrame:
    """Like ``read_landing_folder``, but return one row per record for CSV and JSON Lines files.

    Each chunk's ``content`` is one CSV record or one JSON line wrapped in an array, so these files
    have no size limit. ``block`` and ``place`` define the chunk order. Every file also has one row
    with a null ``place``. For a JSON document, which must be validated as a whole, that row holds
    the full content; for other files it holds no data.
    """
    files_df, skipped_df = _files(spark, directory, suffix)
    logical_path = col("logical_path")
    is_json = logical_path.endswith(".json")
    is_document = is_json & (logical_path == col("file_path"))
    chunk_dfs = [
        files_df.filter(is_document).withColumn(
            "content", _normalize_content(col("content"))
        ),
        files_df.filter(~is_document).withColumn(
            "content", when(is_json, "[]").otherwise("")
        ),
        skipped_df,
    ]
    if not suffix.endswith(".csv"):
        lines_df = _with_file_metadata(
            _build_reader(spark, suffix).text(directory, lineSep="\n"), suffix
        )
        lines_df = lines_df.filter(is_json & ~is_document & has_text("value"))
        chunk_dfs.append(
            _with_record_position(lines_df, concat(lit("["), "value", lit("]")))
        )
    if not suffix.endswith(".json"):
        records_df = _read_record_texts(spark, directory, suffix, width=1)
        chunk_dfs.append(
            _with_record_position(
                records_df.filter(logical_path.endswith(".csv")), col("record_text")
            )
        )
    return union_all(chunk_dfs).drop("landed_at")


def read_csv_records(
    spark: SparkSession, directory: str, suffix: str, width: int
) -> DataFrame:
    """Read CSV records as ``record_text`` from files of any size, skipping each file's header.

    Most records should have ``width`` fields. ``place`` increments by one within a file, and
    ``landed_at`` is the file's modification time.
    """
    raw_df = _read_record_texts(spark, directory, suffix, width).filter(
        col("record_text") != ""
    )
    position = monotonically_increasing_id().alias("place")
    records_df = checkpoint_to_parquet(
        raw_df.select("file_path", "landed_at", position, "record_text")
    )
    headers_df = (
        records_df.groupBy("file_path")
        .agg(F.min("place").alias("place"))
        .select("place")
    )
    return records_df.join(headers_df, "place", "left_anti")


def _files(
    spark: SparkSession, directory: str, suffix: str
) -> tuple[DataFrame, DataFrame]:
    """Return the files Spark reads, with their bytes, and the empty or hidden files it skips."""
    scan_df = _build_reader(spark, suffix).format("binaryFile").load(directory)
    files_df = _with_file_metadata(scan_df, suffix).select(
        "file_path",
        "logical_path",
        to_utc_ntz("modificationTime").alias("landed_at"),
        "content",
    )
    # Include an empty part file only if its output has no non-empty part files.
    listed_df = _with_paths(_list_input_files(scan_df), _decode_uri(col("value"))).drop(
        "value"
    )
    empty_df = listed_df.join(files_df, "logical_path", "left_anti").withColumn(
        "content", lit("")
    )
    hidden_paths = pa.table(
        {"file_path": pa.array(_list_hidden_files(spark, directory), pa.string())}
    )
    hidden_df = _with_paths(spark.createDataFrame(hidden_paths), col("file_path"))
    return files_df, union_all([empty_df, hidden_df]).filter(
        col("logical_path").endswith(suffix)
    )


def _read_record_texts(
    spark: SparkSession, directory: str, suffix: str, width: int
) -> DataFrame:
    """Read CSV records as ``record_text``, including those that do not have ``width`` fields."""
    columns = [f"field_{i}" for i in range(width)]
    schema = ", ".join(f"{name} STRING" for name in [*columns, "misfit"])
    # Splitting on LF preserves CRLF inside quoted values, but leaves a record's trailing CR.
    scan_df = _build_reader(spark, suffix).csv(
        directory,
        schema,
        multiLine=True,
        lineSep="\n",
        escape='"',
        maxColumns=_MAX_CSV_COLUMNS,
        columnNameOfCorruptRecord="misfit",
    )
    values = [*map(col, columns[:-1]), regexp_replace(columns[-1], r"\r\z", "")]
    is_empty_line = (col("field_0") == "\r") & lit(width == 1)
    valid_record = when(is_empty_line, "").otherwise(format_csv_record(values))
    record_text = coalesce(
        regexp_replace("misfit", r"\A\n+|\r?\n?\z", ""), valid_record
    )
    timestamped_df = scan_df.withColumn(
        "landed_at", to_utc_ntz("_metadata.file_modification_time")
    )
    return _with_file_metadata(timestamped_df, suffix).withColumn(
        "record_text", record_text
    )


def _with_file_metadata(scan_df: DataFrame, suffix: str) -> DataFrame:
    """Add the path columns and ``block`` start offset, then filter to files matching ``suffix``."""
    df = scan_df.withColumn("block", col("_metadata.file_block_start"))
    df = _with_paths(df, _decode_uri(col("_metadata.file_path")))
    return df.filter(col("logical_path").endswith(suffix))


def _with_record_position(df: DataFrame, text: Column) -> DataFrame:
    content = make_valid_utf8(text)
    position = monotonically_increasing_id()
    return df.select(
        "file_path",
        "logical_path",
        content.alias("content"),
        "block",
        position.alias("place"),
    )


def _build_reader(spark: SparkSession, suffix: str) -> DataFrameReader:
    glob_pattern = f"{{*{suffix.rpartition('/')[2]},part-*}}"
    return prepare(spark).read.options(
        recursiveFileLookup=True, pathGlobFilter=glob_pattern
    )


def _list_input_files(scan_df: DataFrame) -> DataFrame:
    """Return the input file URIs of ``scan_df`` as a ``value`` column, keeping them in the JVM."""
    spark = scan_df.sparkSession
    uris = spark._jvm.scala.Predef.genericWrapArray(scan_df._jdf.inputFiles()).toSeq()
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )


def _list_hidden_files(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield hidden data files in non-hidden directories, searching breadth-first."""
    fs = FileSystem(spark, directory)
    while fs.matches(directory):
        yield from fs.glob(f"{directory}/{_HIDDEN_FILES_GLOB}")
        directory += "/[^._]*"


def _decode_uri(uri: Column) -> Column:
    # A URI with no host has three slashes in the file listing but only one in the scan metadata.
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return regexp_replace(decoded, r"\A(\w+):///", "$1:/")


def _with_paths(df: DataFrame, physical_path: Column) -> DataFrame:
    path = col("file_path")
    name, ext, epoch = (
        regexp_extract(path, _PART_FILE_PATTERN, group) for group in (1, 2, 3)
    )
    logical_path = (
        when(~path.rlike(_PART_FILE_PATTERN), path)
        .when(ext != "", format_string("%s.%s", name, ext))
        .otherwise(format_string("%s_%s.json", name, epoch))
    )
    return df.withColumn("file_path", physical_path).withColumn(
        "logical_path", logical_path
    )


def _normalize_content(content: Column) -> Column:
    text = make_valid_utf8(content.cast("string"))
    logical_path = col("logical_path")
    records = replace(trimmed(text), lit("\n"), lit(","))
    is_json_lines = (logical_path != col("file_path")) & logical_path.endswith(".json")
    return when(is_json_lines, concat(lit("["), records, lit("]"))).otherwise(text)
