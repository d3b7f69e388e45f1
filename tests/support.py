"""Helpers for building small input tables and comparing results with expected rows or SQL."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.schemas import TABLE_SCHEMAS


def _to_arrow_table(schema: str, rows: Iterable[Mapping]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    rows = list(rows)
    unknown_columns = {name for row in rows for name in row} - set(arrow_schema.names)
    assert not unknown_columns, f"no such columns: {unknown_columns}"
    return pa.Table.from_pylist(rows, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    column_names = StructType.fromDDL(schema).names
    records = [dict(zip(column_names, row, strict=True)) for row in rows]
    return spark.createDataFrame(_to_arrow_table(schema, records), schema)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the schema of input table ``name``. Omitted columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(TABLE_SCHEMAS[name], rows), TABLE_SCHEMAS[name]
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet, empty unless rows are given, and return the directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.pop(name, [])), data_dir / f"{name}.parquet"
        )
    assert not tables, f"no such tables: {list(tables)}"
    return str(data_dir)


def _to_sorted_tuples(arrow_table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [(type(value).__name__, _to_comparable(value)) for value in floats_last]

    return sorted(
        zip(*[column.to_pylist() for column in arrow_table.columns], strict=True),
        key=sort_key,
    )


def _to_comparable(value: object) -> object:
    return repr(value) if value is None or isinstance(value, list | dict) else value


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as sorted tuples, selecting only ``columns`` if given."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def _run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return sorted tuples."""
    return _to_sorted_tuples(_run_sql(sql, data_dir))


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two sorted lists of rows are equal, with a 1e-9 tolerance for floats."""
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as DuckDB's result for ``sql``."""
    actual = df.toArrow()
    expected = _run_sql(sql, data_dir)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.schema} != {expected.schema}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} != {expected.schema}"
    assert_same_rows(_to_sorted_tuples(actual), _to_sorted_tuples(expected))


def evaluate_expression(
    spark: SparkSession, expression: Callable, values: list, data_type: str = "string"
) -> list:
    """Apply a column function to ``values`` and return the results in input order."""
    df = make_df(spark, f"place int, value {data_type}", enumerate(values))
    return [
        row[1]
        for row in collect_sorted_rows(
            df.select("place", expression("value").alias("result"))
        )
    ]


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_arguments: object, **_keywords: object) -> None:
    """Raise ``SimulatedCrash``. Patch this over any function to crash the calling job."""
    raise SimulatedCrash


def assert_approximates(
    actual: list[tuple], exact: list[tuple], min_recall: float
) -> None:
    """Assert that (query, rank, item, score) rows form full rankings that reach ``min_recall``.

    Any (query, item) pair also in ``exact`` must match its score and remaining columns.
    """
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert actual == sorted(actual, key=lambda row: (row[0], -round(row[3], 9)))
    actual_by_pair, exact_by_pair = (
        {(row[0], row[2]): row[3:] for row in rows} for rows in (actual, exact)
    )
    common_pairs = actual_by_pair.keys() & exact_by_pair.keys()
    assert len(actual_by_pair) == len(actual) and len(common_pairs) >= min_recall * len(
        exact_by_pair
    )
    assert_same_rows(
        [actual_by_pair[pair] for pair in common_pairs],
        [exact_by_pair[pair] for pair in common_pairs],
    )


def get_output_row_counts(df: DataFrame, node_text: str) -> list[int]:
    """Execute ``df`` and return the output row count of each plan node containing ``node_text``."""

    def walk(plan) -> Iterator[int]:
        if plan.nodeName() == "AdaptiveSparkPlan":
            yield from walk(plan.executedPlan())
        elif plan.nodeName().endswith("QueryStage"):
            yield from walk(plan.plan())
        elif node_text in plan.simpleString(100) and plan.metrics().contains(
            "numOutputRows"
        ):
            yield plan.metrics().apply("numOutputRows").value()
        for i in range(plan.children().size()):
            yield from walk(plan.children().apply(i))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan()))


def sum_shuffle_metric(df: DataFrame, *columns: str, unit: str = "Records") -> int:
    """Execute ``df`` and sum the records or bytes written by shuffles that have all ``columns``."""

    def walk(plan) -> Iterator[int]:
        if plan.nodeName() == "AdaptiveSparkPlan":
            yield from walk(plan.executedPlan())
        elif plan.nodeName().endswith("QueryStage"):
            yield from walk(plan.plan())
        elif plan.nodeName() == "Exchange" and set(columns) <= set(
            plan.schema().fieldNames()
        ):
            yield plan.metrics().apply(f"shuffle{unit}Written").value()
        for i in range(plan.children().size()):
            yield from walk(plan.children().apply(i))

    # Metrics accumulate across executions of a plan, so build a fresh plan for each call.
    df = df.select("*")
    df.collect()
    return sum(walk(df._jdf.queryExecution().executedPlan()))
