"""Apply a function to a DataFrame in blocks of whole rows that fit in task memory."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.llm import arrays

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 1 << 13

Batches = Iterator[pa.RecordBatch]


def map_blocks(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Sequence],
    result_ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns declared in ``result_ddl`` to ``df``, replacing any with the same name.

    ``func`` receives one Arrow array per input column for each block, and returns one array or list
    per result column. Blocks are sized by the first input column. No shuffle is required.
    """
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_cols = df.drop(*result_schema.names).columns
    # Positional aliases avoid collisions with the result columns and need no quoting.
    aliases = {name: f"_{i}" for i, name in enumerate([*input_cols, *passthrough_cols])}
    aliased_df = df.select(
        [_quoted_column(name).alias(alias) for name, alias in aliases.items()]
    )
    input_aliases, passthrough_aliases = (
        [aliases[name] for name in names] for names in (input_cols, passthrough_cols)
    )
    schema = StructType(
        [*aliased_df.select(passthrough_aliases).schema, *result_schema]
    )
    names = schema.names
    result_types = to_arrow_schema(result_schema).types

    def process_partition(batches: Batches) -> Batches:
        for block in split_into_blocks(batches, block_bytes):
            columns = zip(
                func(*block.select(input_aliases).columns), result_types, strict=True
            )
            results = [pa.array(column, dtype) for column, dtype in columns]
            yield pa.record_batch(
                [*block.select(passthrough_aliases).columns, *results], names
            )

    return aliased_df.mapInArrow(process_partition, schema).toDF(
        *passthrough_cols, *result_schema.names
    )


def _quoted_column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def split_into_blocks(batches: Batches, max_size: int) -> Batches:
    """Slice batches so that the total length of the first column is at most ``max_size``.

    A row that exceeds the limit gets its own block.
    """
    for batch in batches:
        first_column = batch.column(0)
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(first_column.type)
            else pc.binary_length
        )
        offsets = arrays.lengths_to_offsets(
            length_fn(first_column).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(batch):
            max_rows = (
                int(np.searchsorted(offsets, offsets[start] + max_size, "right"))
                - 1
                - start
            )
            length = min(max(max_rows, 1), BLOCK_ROWS)
            yield batch.slice(start, length)
            start += length


def rebatch_by_group(batches: Batches) -> Batches:
    """Rebatch input sorted by its first column so that no group spans two batches."""
    pending = []
    for batch in batches:
        last_group_start = int(arrays.run_offsets(batch.column(0).to_numpy())[-2])
        if last_group_start:
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)
