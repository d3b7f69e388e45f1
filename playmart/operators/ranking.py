"""Skew-resistant row selection, ranking and running aggregates within groups.

A plain window sends an entire group to one task. These functions avoid that by reducing rows before
the shuffle, or by range-partitioning groups so they can be processed in parallel.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
)

from playmart.functions.columns import ColumnOrName
from playmart.functions.numbers import null_to_zero
from playmart.session import checkpoint

Keys = Sequence[str]
Order = Sequence[ColumnOrName]


def latest_by(
    df: DataFrame, keys: Keys, order: Order, *aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order`` in each group, plus group-level ``aggregates``.

    Distinct rows in a group must not tie on ``order``. Nulls in the selected row are preserved.
    """
    sort_key = struct(*order) if len(order) > 1 else order[0]
    latest_values = [
        max_by(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_values, *aggregates)


def top_k(
    df: DataFrame, keys: Keys, order: Order, k: int, rank_column: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows per group by ``order``, with a 1-based rank in ``rank_column``.

    Spark's window group limit keeps only ``k`` rows per group in each task before the shuffle. It
    applies up to a configured threshold; larger ``k`` uses range-partitioned numbering instead.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return numbered(df, keys, order, rank_column).filter(col(rank_column) <= k)
    if not keys:
        df = df.orderBy(*order).limit(k)
    ranked_df = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(col(rank_column) <= k).withColumn(
        rank_column, col(rank_column).cast("long")
    )


def first_by(df: DataFrame, keys: Keys, order: Order) -> DataFrame:
    """Return the first row of each group by ``order``."""
    return top_k(df, keys, order, 1, "_rank").drop("_rank")


def numbered(df: DataFrame, keys: Keys, order: Order, output_column: str) -> DataFrame:
    """Add a 1-based row number within each group."""
    return running_total(df, keys, order, lit(1), output_column)


def running_total(
    df: DataFrame, keys: Keys, order: Order, amount: ColumnOrName, output_column: str
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each group, including the current row."""
    return _running_aggregate(
        df,
        keys,
        order,
        amount,
        output_column,
        F.sum,
        lambda a, b: null_to_zero(a) + null_to_zero(b),
        0,
    )


def running_max_before(
    df: DataFrame, keys: Keys, order: Order, value: ColumnOrName, output_column: str
) -> DataFrame:
    """Add the maximum non-null ``value`` over the preceding rows of each group."""
    return _running_aggregate(
        df, keys, order, value, output_column, F.max, greatest, -1
    )


def _running_aggregate(
    df: DataFrame,
    keys: Keys,
    order: Order,
    value: ColumnOrName,
    output_column: str,
    aggregate: Callable[[ColumnOrName], Column],
    combine: Callable[[Column, Column], Column],
    frame_end: int,
) -> DataFrame:
    """Compute a running aggregate per range partition, combined with a carry from earlier ones.

    Range boundaries come from sampling, so the data is checkpointed to fix them for both steps.
    """
    partitioned_df = df.repartitionByRange(*keys, *order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = checkpoint(partitioned_df)
    join_key = struct("_range", *keys)

    totals = partitioned_df.groupBy("_range", *keys).agg(
        aggregate(value).alias("_total")
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carries = totals.select(
        join_key.alias("_piece"),
        aggregate("_total").over(preceding_window).alias("_carry"),
    )
    # Only a partition's first group can start in an earlier one, so each has at most one carry.
    carries = broadcast(carries.filter(col("_carry").isNotNull()))

    local_window = Window.partitionBy("_range", *keys).orderBy(*order)
    local_aggregate = aggregate(value).over(
        local_window.rowsBetween(Window.unboundedPreceding, frame_end)
    )
    return (
        partitioned_df.withColumn("_local", local_aggregate)
        .withColumn("_piece", join_key)
        .join(carries, "_piece", "left")
        .select(*df.columns, combine(col("_carry"), col("_local")).alias(output_column))
    )
