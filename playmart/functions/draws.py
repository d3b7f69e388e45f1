"""Deterministic pseudorandom values derived from a seed, a row number and a field name.

Unlike ``rand``, they do not depend on partitioning, so a recomputed task produces the same rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    element_at,
    lit,
    lower,
    lpad,
    make_dt_interval,
    pmod,
    right,
    substring,
    xxhash64,
)

from playmart.functions.times import to_epoch_seconds, timestamp_ntz_literal


@dataclass(frozen=True)
class RandomColumnGenerator:
    """Generates independent random values for each row of a table. All ranges are inclusive."""

    seed: int
    table: str
    row_no: Column

    def bits(self, field: str) -> Column:
        """Return a 64-bit hash, unique per row since it is injective in its last BIGINT input."""
        return xxhash64(
            lit(f"{self.seed}:{self.table}:{field}"), self.row_no.cast("long")
        )

    def integer(self, field: str, low: int, high: int) -> Column:
        """Return a uniformly distributed INT."""
        return (pmod(self.bits(field), lit(high - low + 1)) + low).cast("int")

    def number(self, field: str, low: float, high: float, decimals: int) -> Column:
        """Return a uniformly distributed DOUBLE with at most ``decimals`` decimal places."""
        scale = 10**decimals
        return self.integer(field, round(low * scale), round(high * scale)) / scale

    def choice(self, field: str, options: Sequence[str]) -> Column:
        """Return one of ``options``, each with equal probability."""
        return element_at(lit(list(options)), self.integer(field, 1, len(options)))

    def day(self, field: str, start: Column, end: Column) -> Column:
        """Return a uniformly distributed date."""
        offset = pmod(self.bits(field), datediff(end, start) + 1)
        return date_add(start, offset.cast("int"))

    def time(self, field: str, start: date, end: date) -> Column:
        """Return a uniformly distributed TIMESTAMP_NTZ with second precision."""
        seconds = self.integer(
            field, 0, to_epoch_seconds(end) - to_epoch_seconds(start)
        )
        return timestamp_ntz_literal(start) + make_dt_interval(secs=seconds)

    def digits(self, field: str, base: int, width: int) -> Column:
        """Format ``bits`` as uppercase digits in ``base``, padded or truncated to ``width``."""
        return right(lpad(conv(F.hex(self.bits(field)), 16, base), 64, "0"), lit(width))

    def uuid(self, field: str) -> Column:
        """Return a lowercase version 4 UUID. It embeds all of ``bits``, so it is unique."""
        unique_hex = lpad(F.hex(self.bits(field)), 16, "0")
        filler_hex = lpad(F.hex(self.bits(f"{field}.filler")), 16, "0")
        groups = [
            substring(unique_hex, 1, 8),
            substring(unique_hex, 9, 4),
            concat(lit("4"), substring(filler_hex, 1, 3)),
            concat(
                self.choice(f"{field}.variant", "89ab"), substring(filler_hex, 4, 3)
            ),
            concat(substring(unique_hex, 13, 4), substring(filler_hex, 7, 8)),
        ]
        return lower(concat_ws("-", *groups))
