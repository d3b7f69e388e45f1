"""Data-quality reports and feed monitoring. The caller decides whether a failure stops the job."""

import logging
from dataclasses import astuple
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playmart.jobs import quality_suite
from playmart.jobs.quality_suite import CONTRACT_TABLES
from playmart.operators import monitoring
from playmart.plans.defaults import RUN_TIME, resolve_output_dir
from playmart.sources.tables import InputTables, require_declared_columns
from playmart.sources.versioned import publish

logger = logging.getLogger(__name__)


def check_contract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish violation counts for not-null, range, accepted-value and foreign-key rules.

    Differences from the declared schemas are saved as ``schema_report``. If a column is missing or
    has the wrong type, the rules cannot be checked and ``DataCheckError`` is raised.
    """
    tables = InputTables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    if differences := tables.schema_differences(CONTRACT_TABLES):
        logger.warning("schemas differ: %s", "; ".join(map(str, differences)))
        report_schema = "table_name STRING, column_name STRING, declared_type STRING, stored_type STRING"
        publish(
            spark.createDataFrame(map(astuple, differences), report_schema),
            f"{output_path}/schema_report",
        )
        require_declared_columns(differences)
    return publish(
        quality_suite.contract_report(tables), f"{output_path}/contract_report"
    )


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns of the contract tables in which 5% or more of the values are missing.

    Returns one row per column. Blank strings, NaN and empty arrays count as missing.
    """
    return quality_suite.completeness_report(
        InputTables(spark, data_dir), CONTRACT_TABLES
    )


def check_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates of each business key, as they would inflate joins and counts.

    Returns one row per key checked.
    """
    return quality_suite.uniqueness_report(InputTables(spark, data_dir))


def check_freshness(
    spark: SparkSession, data_dir: str, *, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Flag stale feeds that delivered no data in the 24 hours before ``as_of``.

    Returns one row per expected feed, including feeds that have never delivered data.
    """
    return quality_suite.freshness_report(InputTables(spark, data_dir), as_of)


def detect_anomalies(
    spark: SparkSession, data_dir: str, *, days: int = 7, deviations: int = 3
) -> DataFrame:
    """Flag drops and spikes in the daily volume of listening records.

    Returns one row per day for each market and for ``all``. A day is flagged if its volume is more
    than ``deviations`` standard deviations from the mean of the preceding ``days`` days.
    """
    volumes = monitoring.compute_daily_volumes(
        InputTables(spark, data_dir)["user_history"]
    )
    return monitoring.flag_anomalies(volumes, days, deviations)


def api_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily error rates, arrival times and latency for each API.

    A day passes if under 1% of its attempts failed.
    """
    return monitoring.compute_api_health(InputTables(spark, data_dir)["api_responses"])


def api_latency_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency of each API method.

    Uses a quantile sketch to avoid sorting the whole log. Counts and maxima are exact.
    """
    return monitoring.estimate_latency_percentiles(
        InputTables(spark, data_dir)["api_responses"]
    )


def call_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each API call by whether it needed retries and whether they succeeded.

    Calls with outcome ``failed`` should be fetched from a fallback source.
    """
    return monitoring.classify_retry_outcomes(
        InputTables(spark, data_dir)["api_responses"]
    )
