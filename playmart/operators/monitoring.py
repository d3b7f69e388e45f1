"""Feed monitoring: ingestion volumes, API errors, latency and retries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    when,
)

from playmart.functions.numbers import null_to_zero
from playmart.functions.text import normalize_market_code
from playmart.functions.times import to_calendar_date
from playmart.operators.joins import lookup_join
from playmart.operators.payloads import OK, classify
from playmart.session import checkpoint

# Error rate SLO, and the maximum number of attempts a collector makes per call.
MAX_ERROR_RATE = 0.01
MAX_ATTEMPTS = 3


def compute_daily_volumes(history: DataFrame) -> DataFrame:
    """Count ingested listening records per day by market and for ``all``, zero-filling gaps."""
    records = history.select(
        "history_id", to_calendar_date("fetched_at").alias("arrival_date"), "market"
    )
    market = coalesce(normalize_market_code("market"), lit("unknown"))
    daily_counts = checkpoint(
        records.distinct()
        .groupBy("arrival_date", "market")
        .count()
        .withColumn("series", explode(array(market, lit("all"))))
    )
    min_date, max_date = daily_counts.agg(
        F.min("arrival_date"), F.max("arrival_date")
    ).first()
    dates = sequence(lit(min_date).cast("date"), lit(max_date).cast("date"))
    date_spine = (
        daily_counts.select("series")
        .distinct()
        .withColumn("arrival_date", explode(dates))
    )
    return (
        daily_counts.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("series", "arrival_date")
        .agg(null_to_zero(F.sum("count")).alias("volume"))
    )


def flag_anomalies(
    volumes: DataFrame, days: int = 7, z_threshold: int = 3
) -> DataFrame:
    """Flag volumes more than ``z_threshold`` standard deviations from the preceding days' mean.

    ``volumes`` has one row per series and calendar day, which bounds each window partition.
    """
    if days < 2:
        raise ValueError("a standard deviation needs at least two trailing days")
    trailing_window = (
        Window.partitionBy("series").orderBy("arrival_date").rowsBetween(-days, -1)
    )
    volume = col("volume").cast("decimal(15,0)")
    total = when(
        count("*").over(trailing_window) == days, F.sum(volume).over(trailing_window)
    )
    # Scale both sides of the comparison to integers, so it is exact at the threshold.
    scaled_variance = (
        days * F.sum(volume * volume).over(trailing_window) - total * total
    )
    scaled_deviation = days * volume - total
    is_anomaly = (
        (days - 1) * scaled_deviation * scaled_deviation
        > z_threshold**2 * days * scaled_variance
    )
    return volumes.withColumns(
        {
            "trailing_mean": total.cast("double") / days,
            "trailing_stddev": sqrt(
                scaled_variance.cast("double") / (days * (days - 1))
            ),
            "is_anomaly": is_anomaly.eqNullSafe(True),
        }
    )


def _classify_and_deduplicate(responses: DataFrame, *columns: str) -> DataFrame:
    """Add ``is_good`` and deduplicate responses. Classifying first avoids shuffling payloads."""
    is_good = (col("outcome") == OK).alias("is_good")
    return classify(responses).select("response_id", *columns, is_good).distinct()


def compute_api_health(
    responses: DataFrame, max_error_rate: float = MAX_ERROR_RATE
) -> DataFrame:
    """Compute error rate, first and last arrival, and exact latency percentiles per source and day.

    Responses are pre-aggregated by duration, so the window runs over a histogram of whole
    milliseconds regardless of the daily response count.
    """
    group_keys = ["source_name", "fetch_date"]
    histogram = (
        _classify_and_deduplicate(responses, "source_name", "fetched_at", "duration_ms")
        .withColumn("fetch_date", to_calendar_date("fetched_at"))
        .groupBy(*group_keys, "duration_ms")
        .agg(
            count("*").alias("responses"),
            count("duration_ms").alias("timed"),
            count_if(~col("is_good")).alias("failures"),
            F.min("fetched_at").alias("first_arrival"),
            F.max("fetched_at").alias("last_arrival"),
        )
    )
    day_window = Window.partitionBy(*group_keys)
    cumulative = histogram.withColumns(
        {
            "at_or_below": F.sum("timed").over(day_window.orderBy("duration_ms")),
            "all_timed": F.sum("timed").over(day_window),
        }
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = col("at_or_below") * 100 >= col("all_timed") * percent
        return F.min(when(reaches_percentile, col("duration_ms"))).alias(
            f"p{percent}_ms"
        )

    error_rate = F.sum("failures") / F.sum("responses")
    return cumulative.groupBy(*group_keys).agg(
        F.sum("responses").alias("responses"),
        F.sum("failures").alias("failures"),
        error_rate.alias("error_rate"),
        (error_rate < max_error_rate).alias("passed"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
        percentile(50),
        percentile(95),
    )


def estimate_latency_percentiles(
    responses: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate latency percentiles per API method, with a rank error under ``1 / accuracy``."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    group_keys = ["source_name", "api_method"]
    durations = responses.filter(isnotnull("duration_ms")).select(
        "response_id", *group_keys, "duration_ms"
    )
    summary = (
        durations.distinct()
        .groupBy(*group_keys)
        .agg(
            count("*").alias("responses"),
            percentile_approx("duration_ms", list(quantiles.values()), accuracy).alias(
                "estimates"
            ),
            F.max("duration_ms").alias("max_ms"),
        )
    )
    estimates = [col("estimates")[i].alias(name) for i, name in enumerate(quantiles)]
    return summary.select(*group_keys, "responses", *estimates, "max_ms")


def classify_retry_outcomes(
    responses: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Classify each call as a ``first_try`` success, ``recovered`` on a retry, or ``failed``."""
    eligible_responses = responses.filter(col("attempt") <= max_attempts)
    attempts = checkpoint(
        _classify_and_deduplicate(
            eligible_responses, "call_id", "attempt", "api_method", "subject"
        )
    )
    attempt_order = struct("attempt", "response_id")
    first_successes = (
        attempts.filter("is_good")
        .groupBy("call_id")
        .agg(F.min(attempt_order).alias("accepted"))
    )
    calls = (
        lookup_join(attempts, first_successes, ["call_id"])
        .filter(isnull("accepted") | (attempt_order <= col("accepted")))
        .groupBy("call_id")
        .agg(
            min_by(struct("api_method", "subject"), attempt_order).alias("first"),
            count("*").alias("attempts"),
            F.max("accepted.response_id").alias("accepted_response_id"),
        )
    )
    outcome = (
        when(isnull("accepted_response_id"), "failed")
        .when(col("attempts") == 1, "first_try")
        .otherwise("recovered")
    )
    return calls.select(
        "call_id",
        "first.*",
        "attempts",
        outcome.alias("outcome"),
        "accepted_response_id",
    )
