"""Reading ledger and landing tables stored as Parquet.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of parts).
Callers name the columns they need so the scan's ReadSchema stays narrow; the
heavy columns (``inbound_files.content``, the 44 sheet columns) are only read
by the jobs that use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one table; project ``columns`` right at the scan when given."""
    df = spark.read.parquet(table_path(root, name))
    if columns is not None:
        df = df.select(*columns)
    return df


class Tables:
    """Lazy access to the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __call__(self, name: str, *columns: str) -> DataFrame:
        return read_table(self.spark, self.root, name, list(columns) if columns else None)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over at least ``min_partitions`` tasks (default: the cluster's cores).

    A table stored as one small file is read by one task however many cores
    there are.  When a scan yields fewer partitions than that, a round-robin
    repartition spreads the rows; on large tables, which already split into
    many partitions, this returns the scan unchanged and adds no shuffle.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)


def read_jdbc_table(spark: SparkSession, url: str, table: str, key: str, num_partitions: int,
                    properties: dict[str, str] | None = None,
                    bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read a ledger table from a database in ``num_partitions`` parallel key ranges.

    Each task reads one range of the integer primary key ``key``; without
    ``bounds`` the key's minimum and maximum are fetched first by a one-row
    query that the database answers.  The JDBC driver for ``url`` must be on
    the classpath.
    """
    props = dict(properties or {})
    if bounds is None:
        edge = spark.read.jdbc(url, f"(SELECT min({key}) AS lo, max({key}) AS hi FROM {table}) b",
                               properties=props).collect()[0]
        bounds = (int(edge.lo or 0), int(edge.hi or 0))
    return spark.read.jdbc(url, table, column=key, lowerBound=bounds[0], upperBound=bounds[1] + 1,
                           numPartitions=num_partitions, properties=props)
