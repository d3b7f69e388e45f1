"""Synthetic tables for use when a real source is unavailable.

Each is a projection of ``spark.range``: nothing is shuffled, and a row depends only on the seed
and its ``row_no``. All names, addresses and numbers are fictitious.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    concat_ws,
    date_add,
    format_string,
    initcap,
    lit,
    lower,
    substring,
    when,
)

from playmart.functions.draws import RandomColumnGenerator
from playmart.functions.times import to_calendar_date, timestamp_ntz_literal
from playmart.schemas import AUDIO_COLUMNS, MAIN_GENRES, MEASURE_RANGES, QUALITY_FLAGS

# Age range for synthetic users and status values for synthetic transactions.
MIN_AGE, MAX_AGE = 18, 90
TRANSACTION_STATUSES = ("completed", "pending", "failed")

CURRENCIES = (
    "AUD",
    "BRL",
    "CAD",
    "CHF",
    "EUR",
    "GBP",
    "INR",
    "JPY",
    "KRW",
    "SEK",
    "USD",
    "VND",
)
EXAMPLE_DOMAINS = ("example.com", "example.net", "example.org")
STREET_SUFFIXES = ("Avenue", "Lane", "Road", "Square", "Street", "Way")

_CONSONANTS = "bdfgklmnprstvz"
_VOWELS = "aeiou"
_AUDIO_RANGES = {"loudness": (-60, 0), "tempo": (50, 210)}
_ROWS_PER_TASK = 1_000_000
_MIN_ROWS_PER_TASK = 10_000


def users(spark: SparkSession, count: int, seed: int, as_of: datetime) -> DataFrame:
    """Generate users aged 18 to 90 whose accounts were created in the decade of ``as_of``."""
    rng = RandomColumnGenerator(seed, "users", col("row_no"))
    first_name = _word(rng, "given", 2)
    last_name = _word(rng, "family", 3)
    username = lower(concat_ws(".", first_name, last_name, "row_no"))
    street = concat_ws(
        " ",
        rng.integer("house", 1, 999),
        _word(rng, "street", 3),
        rng.choice("street.kind", STREET_SUFFIXES),
    )
    town = concat_ws(
        " ", _word(rng, "town", 3), rng.integer("postcode", 10_000, 99_999)
    )
    # Numbers from 555-0100 to 555-0199 are reserved for fictional use.
    phone = format_string(
        "+1-%d-555-0%d", rng.integer("area", 200, 999), rng.integer("line", 100, 199)
    )
    as_of_date = to_calendar_date(timestamp_ntz_literal(as_of))
    min_dob = date_add(add_months(as_of_date, -12 * (MAX_AGE + 1)), 1)
    return _generate_row_numbers(spark, count).select(
        "row_no",
        rng.uuid("user_id").alias("user_id"),
        concat_ws(" ", first_name, last_name).alias("full_name"),
        concat_ws("@", username, rng.choice("domain", EXAMPLE_DOMAINS)).alias("email"),
        concat_ws(", ", street, town).alias("address"),
        phone.alias("phone"),
        rng.day("dob", min_dob, add_months(as_of_date, -12 * MIN_AGE)).alias("dob"),
        rng.time("created_at", date(as_of.year // 10 * 10, 1, 1), as_of).alias(
            "created_at"
        ),
    )


def transactions(
    spark: SparkSession,
    count: int,
    seed: int,
    as_of: datetime,
    user_count: int | None = None,
) -> DataFrame:
    """Generate transactions with amounts under 1,000, dated in the year of ``as_of``.

    If ``user_count`` is set, ``user_id`` is a foreign key to the ``users`` table generated with
    that count and the same seed. Otherwise it is a random UUID that references no user.
    """
    rng = RandomColumnGenerator(seed, "transactions", col("row_no"))
    user_rng = (
        RandomColumnGenerator(seed, "users", rng.integer("payer", 1, user_count))
        if user_count
        else rng
    )
    return _generate_row_numbers(spark, count).select(
        "row_no",
        rng.uuid("transaction_id").alias("transaction_id"),
        user_rng.uuid("user_id").alias("user_id"),
        rng.number("amount", 0.01, 999.99, 2).cast("decimal(5,2)").alias("amount"),
        rng.choice("currency", CURRENCIES).alias("currency"),
        rng.time("paid_at", date(as_of.year, 1, 1), as_of).alias("paid_at"),
        rng.choice("status", TRANSACTION_STATUSES).alias("status"),
    )


def sensor_readings(
    spark: SparkSession, count: int, seed: int, as_of: datetime
) -> DataFrame:
    """Generate air-quality readings dated in the year of ``as_of``.

    ``quality_flag`` is independent of the measurement values.
    """
    rng = RandomColumnGenerator(seed, "readings", col("row_no"))
    return _generate_row_numbers(spark, count).select(
        "row_no",
        rng.uuid("sensor_id").alias("sensor_id"),
        rng.time("measured_at", date(as_of.year, 1, 1), as_of).alias("measured_at"),
        *[
            rng.number(name, *bounds, 2).alias(name)
            for name, bounds in MEASURE_RANGES.items()
        ],
        rng.choice("quality_flag", QUALITY_FLAGS).alias("quality_flag"),
    )


def tracks(spark: SparkSession, count: int, seed: int, as_of: datetime) -> DataFrame:
    """Generate tracks released up to ``as_of``, with ``artists`` as a list-literal string."""
    rng = RandomColumnGenerator(seed, "tracks", col("row_no"))

    def generate_name(field: str, syllables: int) -> Column:
        return concat_ws(
            " ", _word(rng, f"{field}.1", 2), _word(rng, f"{field}.2", syllables)
        )

    # Thirteen base-36 digits encode all 64 bits of the random value, which makes the id unique.
    track_id = concat(rng.digits("id", 36, 13), lower(rng.digits("id.filler", 36, 9)))
    featured_artist = when(
        rng.integer("has_guest", 1, 5) == 1, generate_name("guest", 1)
    )
    artist_names = concat_ws("', '", generate_name("artist", 1), featured_artist)
    release_date = rng.day(
        "release_date",
        lit(date(1960, 1, 1)),
        to_calendar_date(timestamp_ntz_literal(as_of)),
    )
    return _generate_row_numbers(spark, count).select(
        "row_no",
        track_id.alias("track_id"),
        generate_name("title", 3).alias("track_name"),
        concat(lit("['"), artist_names, lit("']")).alias("artists"),
        generate_name("album", 2).alias("album"),
        release_date.alias("release_date"),
        rng.choice("genre", MAIN_GENRES).alias("genre"),
        rng.integer("popularity", 0, 100).alias("popularity"),
        rng.integer("duration_ms", 60_000, 600_000).cast("long").alias("duration_ms"),
        (rng.integer("is_explicit", 1, 4) == 1).alias("is_explicit"),
        rng.integer("music_key", 0, 11).alias("music_key"),
        rng.integer("music_mode", 0, 1).alias("music_mode"),
        *[
            rng.number(name, *_AUDIO_RANGES.get(name, (0, 1)), 3).alias(name)
            for name in AUDIO_COLUMNS
        ],
    )


def _generate_row_numbers(spark: SparkSession, count: int) -> DataFrame:
    """Generate ``row_no`` from 1 to ``count``, balancing parallelism against output file size."""
    if count < 0:
        raise ValueError(f"cannot generate {count} rows")
    parallelism = min(
        spark.sparkContext.defaultParallelism, count // _MIN_ROWS_PER_TASK
    )
    num_partitions = max(parallelism, count // _ROWS_PER_TASK + 1)
    return spark.range(1, count + 1, numPartitions=num_partitions).toDF("row_no")


def _word(rng: RandomColumnGenerator, field: str, syllables: int) -> Column:
    """Generate a capitalised, pronounceable word from random consonant-vowel pairs."""
    pairs = lit(
        "".join(consonant + vowel for consonant in _CONSONANTS for vowel in _VOWELS)
    )
    max_index = len(_CONSONANTS) * len(_VOWELS) - 1
    indices = [rng.integer(f"{field}.{i}", 0, max_index) for i in range(syllables)]
    return initcap(concat(*[substring(pairs, index * 2 + 1, 2) for index in indices]))
