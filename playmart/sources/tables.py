"""Input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from playmart.errors import DataCheckError
from playmart.schemas import TABLE_SCHEMAS
from playmart.session import prepare
from playmart.sources.filesystem import FileSystem
from playmart.sources.landing import read_landing_folder
from playmart.sources.versioned import VersionedTable


@dataclass(frozen=True)
class SchemaDifference:
    """A mismatch between a column's declared and stored types. ``None`` means it is missing."""

    table_name: str
    column_name: str
    declared_type: str | None
    stored_type: str | None

    def __str__(self) -> str:
        return (
            f"{self.table_name}.{self.column_name} is {self.stored_type or 'missing'}, "
            f"declared {self.declared_type or 'nowhere'}"
        )


class InputTables:
    """Reads the tables in ``folder`` with their declared schemas, e.g. ``tables["raw_tracks"]``.

    Tables written to ``typed_folder`` by the typed load take precedence. The exception is
    ``user_history``, where the typed plays are unioned with any polled history.
    """

    def __init__(
        self, spark: SparkSession, folder: str, typed_folder: str | None = None
    ):
        self.spark = prepare(spark)
        self.folder = folder
        self.typed_folder = typed_folder

    def __getitem__(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(TABLE_SCHEMAS[name])
        typed_df = self._typed(name)
        if typed_df is None:
            return reader.parquet(self._path(name))
        typed_df = typed_df.select(*StructType.fromDDL(TABLE_SCHEMAS[name]).names)
        return (
            reader.parquet(self._path(name)).union(typed_df)
            if self._is_added(name)
            else typed_df
        )

    def typed_loads(self, table_names: Iterable[str]) -> dict[str, int]:
        """Return the high-water mark (last loaded ID) of each given table in ``typed_folder``."""
        tables = {name: self._stored(name) for name in table_names if self.typed_folder}
        return {
            name: table.properties().get("last_id", 0) for name, table in tables.items()
        }

    def landed(self, landing_dir: str | None = None, ending: str = "") -> DataFrame:
        """Read files with suffix ``ending`` from ``landing_dir``, or ``landed_files`` if unset."""
        if landing_dir:
            return read_landing_folder(self.spark, landing_dir, ending)
        path = col("file_path")
        return (
            self["landed_files"]
            .filter(path.endswith(ending))
            .withColumn("logical_path", path)
        )

    def requests(self, *kinds: str) -> DataFrame:
        """Return the user requests of the given kinds."""
        return self["user_requests"].filter(col("kind").isin(*kinds))

    def schema_differences(self, table_names: Iterable[str]) -> list[SchemaDifference]:
        """Return the missing columns, extra columns and type mismatches in the given tables."""
        differences = []
        for name in table_names:
            declared = _column_types(StructType.fromDDL(TABLE_SCHEMAS[name]))
            if (df := self._typed(name)) is None or self._is_added(name):
                df = self.spark.read.parquet(self._path(name))
            stored = _column_types(df.schema)
            differences += [
                SchemaDifference(name, column, declared.get(column), stored.get(column))
                for column in {**declared, **stored}
                if declared.get(column) != stored.get(column)
            ]
        return differences

    def _typed(self, name: str) -> DataFrame | None:
        table = self.typed_folder and self._stored(name)
        return table.read() if table and table.exists() else None

    def _stored(self, name: str) -> VersionedTable:
        stored_name = "response_plays" if name == "user_history" else name
        return VersionedTable(self.spark, f"{self.typed_folder}/{stored_name}")

    def _is_added(self, name: str) -> bool:
        path = self._path(name)
        return name == "user_history" and FileSystem(self.spark, path).exists(path)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def require_declared_columns(differences: Iterable[SchemaDifference]) -> None:
    """Raise if a declared column is missing or has the wrong type. Extra columns are allowed."""
    errors = [str(difference) for difference in differences if difference.declared_type]
    if errors:
        raise DataCheckError("; ".join(errors))


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
