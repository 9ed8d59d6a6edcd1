"""Tables that micro-batches update, and reading the landing tables as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formledger.sources.tables import table_path


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` (one file or a folder of parts) as a file stream.

    The schema comes from the table as it is now; new part files are picked up
    as they land.  The path is written as a pattern that only this table matches,
    which lets a single-file table be streamed too.
    """
    schema = spark.read.parquet(table_path(root, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(table_path(root, name)[:-1] + "[t]")


class ChangeTable:
    """Rows that a stream's micro-batches write; the newest row of each key is the table's content.

    Each micro-batch appends its rows with its number, ``epoch``.  One that runs again after a stop appends the
    same rows once more, which changes nothing, since a key's rows of one epoch are equal.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: str | T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        empty = spark.createDataFrame([], schema)
        self.columns = empty.columns
        self.stored = T.StructType([*empty.schema.fields, T.StructField("epoch", T.LongType())])
        empty.write.mode("ignore").parquet(f"{self.path}/epoch=-1")  # so that a new table can be read

    def add(self, rows: DataFrame, epoch: int) -> None:
        rows.select(*self.columns, F.lit(epoch).alias("epoch")).write.mode("append").partitionBy("epoch").parquet(self.path)

    def rows(self) -> DataFrame:
        """Every row with its ``epoch``; a filter on that column reads only the folders it needs."""
        return self.spark.read.schema(self.stored).parquet(self.path)

    def current(self, only: DataFrame | None = None) -> DataFrame:
        """The newest row of every key, or of the keys whose columns ``only`` lists."""
        rows = self.rows() if only is None else self.rows().join(only, only.columns, "left_semi")
        rest = [c for c in self.columns if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*rest), F.col("epoch")).alias("_row"))
        return newest.select(*[F.col(f"_row.{c}").alias(c) if c in rest else F.col(c) for c in self.columns])
