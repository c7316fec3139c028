"""Loading a live database table (metadata store, compute node) over JDBC.

Values keep their NULLs and column names. With a numeric ``partition_column``
and bounds, Spark splits the read into ``num_partitions`` range queries that
run in parallel on the executors, instead of one query through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` (a name or a parenthesised query) from the database at ``url``."""
    props = dict(properties or {})
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned JDBC read needs lower_bound, upper_bound and num_partitions")
        return spark.read.jdbc(
            url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
            numPartitions=num_partitions, properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)
