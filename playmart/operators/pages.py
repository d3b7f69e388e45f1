"""Record extraction from the ingested pages of paginated collection runs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    isnotnull,
    isnull,
    min_by,
    posexplode,
    row_number,
    struct,
    when,
)

from playmart.functions.columns import to_one_based
from playmart.functions.json_values import (
    array_elements,
    integer_at,
    parse_json,
    string_at,
)
from playmart.functions.numbers import null_to_zero
from playmart.operators.payloads import http_succeeded


@dataclass(frozen=True)
class PaginationSettings:
    """Requested page size, record limit per run, and retry limit per page."""

    page_size: int = 10
    max_records: int = 100
    max_retries: int = 3

    def __post_init__(self):
        if self.page_size < 1 or self.max_records < 1 or self.max_retries < 0:
            raise ValueError(f"impossible paging settings: {self}")

    @property
    def offsets(self) -> list[int]:
        """All page offsets a run may need, given that every page before the last is full."""
        return list(range(0, self.max_records, self.page_size))


def select_readable_pages(pages: DataFrame, settings: PaginationSettings) -> DataFrame:
    """Select the first successful attempt per run and offset, up to the first missing page.

    ``records_before`` is the record count of the preceding pages. ``last_page_start`` is the offset
    where the run ends, on a partial page or at the record limit; it is null for a failed run.
    Each window partition holds at most one row per offset in ``settings.offsets``.
    """
    attempts = pages.filter(
        col("page_start").isin(settings.offsets)
        & (col("attempt") <= settings.max_retries + 1)
        & http_succeeded()
    ).withColumn("size", array_size(array_elements(parse_json("payload"))))
    valid_attempt_order = when(isnotnull("size"), struct("attempt", "page_id"))
    valid_pages = (
        attempts.groupBy("run_id", "page_start")
        .agg(min_by(struct("payload", "size"), valid_attempt_order).alias("page"))
        .filter(isnotnull("page"))
        .select("run_id", "page_start", "page.*")
    )

    run_window = Window.partitionBy("run_id")
    start = col("page_start")
    size = col("size")
    ordered_window = run_window.orderBy(start)
    contiguous_pages = valid_pages.withColumns(
        {
            "expected_start": (row_number().over(ordered_window) - 1)
            * settings.page_size,
            "records_before": F.sum(size).over(ordered_window) - size,
        }
    ).filter(start == col("expected_start"))
    ends_run = (size < settings.page_size) | (
        col("records_before") + size >= settings.max_records
    )
    last_start = F.min(when(ends_run, start)).over(run_window).alias("last_page_start")
    return contiguous_pages.select(
        "run_id", start, "payload", "records_before", last_start
    )


def extract_collected_records(
    readable_pages: DataFrame, settings: PaginationSettings
) -> DataFrame:
    """Extract up to ``max_records`` per completed run, each in full in the VARIANT ``record``."""
    return (
        readable_pages.filter(col("page_start") <= col("last_page_start"))
        .select(
            "*",
            posexplode(array_elements(parse_json("payload"))).alias("place", "record"),
        )
        .select(
            "run_id",
            (col("records_before") + to_one_based("place")).alias("record_pos"),
            "page_start",
            integer_at("record", "$.id").alias("record_id"),
            string_at("record", "$.title").alias("title"),
            "record",
        )
        .filter(col("record_pos") <= settings.max_records)
    )


def failed_runs(
    pages: DataFrame, readable_pages: DataFrame, settings: PaginationSettings
) -> DataFrame:
    """Return each incomplete run with the offset of its first missing page."""
    progress = readable_pages.groupBy("run_id").agg(
        count("*").alias("pages_read"),
        F.max("last_page_start").alias("last_page_start"),
    )
    runs = pages.select("run_id").distinct().join(progress, "run_id", "left")
    return runs.filter(isnull("last_page_start")).select(
        "run_id",
        (null_to_zero("pages_read") * settings.page_size).alias("missing_page_start"),
    )
