"""Tables written once to the shared folder, and connected components over them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formledger.operators.joins import bounded_broadcast
from formledger.session import shared_dir

# Up to so many ids are sent to every task, so that the documents they belong to stay where they are.
SMALL_ROWS = 2_000_000

_noted: ContextVar[list[str] | None] = ContextVar("noted", default=None)


@contextmanager
def noting(folders: list[str]) -> Iterator[None]:
    """Add every folder that ``staged`` makes inside to ``folders``, so that it can be discarded later."""
    before = _noted.set(folders)
    try:
        yield
    finally:
        _noted.reset(before)


def discard(spark: SparkSession, folders: list[str]) -> None:
    """Delete ``folders``, which ``noting`` gave, and empty the list; nothing may read them any more."""
    while folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folders.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files every executor can reach: nothing upstream runs
    twice, and values such as generated numbers stay the same when an executor is lost.
    """
    path = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    if (folders := _noted.get()) is not None:
        folders.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (``a``, ``b``, both not null).

    Returns one row per linked id: ``id`` and ``component``, the smallest id it reaches.

    Each round first links every larger neighbour of an id to the id's smallest
    neighbour, then every smaller one; both keep the components and turn them into stars
    in a number of rounds that grows with the logarithm of the longest path.  The neighbours
    of an id are dealt over as many slots as there are shuffle partitions, so that an id with
    very many links never puts them all into one task.
    """
    slots = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.union(edges.select("b", "a")) if larger else edges
        both = both.withColumn("slot", F.pmod(F.xxhash64("b"), F.lit(slots)))
        low = both.groupBy("a", "slot").agg(F.min("b").alias("m")).select(
            "a", "slot", F.least("a", F.min("m").over(Window.partitionBy("a"))).alias("m"))
        joined = both.join(low, ["a", "slot"])
        if larger:
            out = joined.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
                low.select("a", F.col("m").alias("b")))
        return out.filter("a <> b").distinct()

    edges = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a <> b").distinct(), "links")
    before = None
    while True:
        edges = staged(star(star(edges, True), False), "stars")
        now = tuple(edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")),
                              F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _of_files(docs: DataFrame) -> bool:
    """Whether the rows of ``docs`` know their place in a Parquet file."""
    try:
        return bool(docs.select("_metadata.file_path", "_metadata.row_index").columns)
    except AnalysisException:
        return False


def numbered(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``row`` with a number of its own, ``row_id``.

    A row's number comes from its Parquet file and its place there, so it stays the same whenever the table is
    read, and the table isn't copied.  Rows that don't come straight from such files are written first.
    """
    docs = docs if _of_files(docs) else staged(docs, "rows")
    path = F.col("_metadata.file_path").alias("path")
    files = staged(docs.select(path).distinct().select("path", F.row_number().over(Window.orderBy("path")).alias("file")), "files")
    places = docs.select(F.struct(*docs.columns).alias("row"), path, F.col("_metadata.row_index").alias("place"))
    return places.join(F.broadcast(files), "path").select(
        "row", (F.shiftleft(F.col("file").cast("long"), 40) + F.col("place")).alias("row_id"))


def first_of_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The columns of ``row`` of ``numbered`` rows, with one row left of each group.

    ``groups`` has ``row_id`` and ``group_id``; rows that it lacks stay.  The smallest ``doc_id`` of
    a group wins, and a row without one only when the whole group has none.  The rows to drop are
    counted first, and the documents are moved only when these are too many for a broadcast.
    """
    groups = staged(groups.join(rows.select("row_id", "row.doc_id"), "row_id"), "grouped-rows")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id")
    firsts = groups.groupBy("group_id").agg(F.min(order)["row_id"].alias("row_id"))
    gone = bounded_broadcast(groups.select("row_id").join(firsts, "row_id", "left_anti"), SMALL_ROWS)
    return rows.join(gone, "row_id", "left_anti").select("row.*")
