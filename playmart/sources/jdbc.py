"""Parallel JDBC reads of a staging table, partitioned by its serial ID column."""

from pyspark.sql import DataFrame, SparkSession

IDS_PER_TASK = 1_000_000
# Each task opens a connection, and databases limit concurrent connections.
MAX_CONNECTIONS = 32


def read_database_table(
    spark: SparkSession, url: str, table: str, id_column: str = "id"
) -> DataFrame:
    """Read ``table`` up to its maximum ID at the time of the call.

    The JDBC driver must be on the classpath. Rows inserted later are excluded, so that a copy and
    its validation see the same ID range.
    """

    def read_jdbc(**options: object) -> DataFrame:
        reader = spark.read.format("jdbc")
        return reader.options(
            url=url, preferTimestampNTZ=True, fetchsize=10_000, **options
        ).load()

    bounds_query = (
        f"SELECT min({id_column}) AS lowest, max({id_column}) AS highest FROM {table}"
    )
    min_id, max_id = (bound or 0 for bound in read_jdbc(query=bounds_query).first())
    df = read_jdbc(dbtable=table, **jdbc_partition_options(id_column, min_id, max_id))
    return df.filter(df[id_column] <= max_id)


def jdbc_partition_options(
    id_column: str, min_id: int, max_id: int
) -> dict[str, object]:
    """Return the JDBC reader options that partition an ID range across tasks."""
    return {
        "partitionColumn": id_column,
        "lowerBound": min_id,
        "upperBound": max_id + 1,
        "numPartitions": min((max_id - min_id) // IDS_PER_TASK + 1, MAX_CONNECTIONS),
    }
