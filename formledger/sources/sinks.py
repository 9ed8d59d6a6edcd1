"""Sinks: fixed-header CSV exports and a versioned, publish-last ledger store.

Parquet has no transactions, so every ledger change is written as a new
version folder and becomes visible only when a small publication marker is
written after all of the run's tables succeeded.  Earlier versions are never
overwritten; a stopped run leaves only unpublished folders that readers ignore.
"""

from __future__ import annotations

import datetime
import hashlib
import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options for exports: empty cells stay empty, quotes are doubled, and
# leading or trailing spaces of vendor values are kept as they are.
CSV_OPTIONS = {
    "header": "true",
    "emptyValue": "",
    "nullValue": "",
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def flag_text(c: Column) -> Column:
    """Booleans as the exports print them: True, False or empty."""
    return F.when(c, F.lit("True")).when(~c, F.lit("False"))


def fixed_columns(df: DataFrame, header: list[str], keep: list[str] = ()) -> DataFrame:
    """Select ``header`` in order; missing columns are empty, extra ones dropped.

    Boolean columns are printed as True/False; every value becomes text.
    Columns in ``keep`` follow unchanged (e.g. a row number to order by).
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cols = []
    for name in header:
        if name not in types:
            cols.append(F.lit(None).cast("string").alias(name))
        elif isinstance(types[name], T.BooleanType):
            cols.append(flag_text(F.col(f"`{name}`")).alias(name))
        else:
            cols.append(F.col(f"`{name}`").cast("string").alias(name))
    return df.select(*cols, *[F.col(f"`{name}`") for name in keep])


# Rows per file of a per-key export: a key's rows are written in chunks of this
# many consecutive rows, one writer task per chunk.
EXPORT_CHUNK_ROWS = 1_000_000


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None,
              mode: str = "errorifexists", order_by: str | None = None,
              chunk_rows: int = EXPORT_CHUNK_ROWS, keep_order_column: bool = True) -> None:
    """Write CSV with a header; ``partition_by`` gives one folder per key value.

    With ``order_by`` (a row number inside the key, from 1), the rows of each key are
    cut into chunks of ``chunk_rows`` consecutive rows; a chunk goes to one
    task and its rows are written in order.  A key with few rows is then one
    file, and a key holding a third of all rows is spread over many tasks and
    files instead of one.  ``keep_order_column=False`` leaves the row number
    out of the files.
    """
    out = df
    if partition_by and order_by:
        chunk = F.floor((F.col(order_by) - 1) / F.lit(chunk_rows))
        out = (out.repartition(*[F.col(c) for c in partition_by], chunk)
               .sortWithinPartitions(*partition_by, order_by))
        if not keep_order_column:
            out = out.drop(order_by)
    writer = out.write.mode(mode).options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def csv_line(columns: list[str]) -> Column:
    """One CSV line with its CR LF; cells are quoted only where they must be, and NULL is nothing."""
    def cell(name: str) -> Column:
        value = F.col(f"`{name}`").cast("string")
        quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(F.when(value.rlike('[",\\r\\n]'), quoted).otherwise(value), F.lit(""))
    return F.concat(F.concat_ws(",", *map(cell, columns)), F.lit("\r\n"))


def write_csv_files(df: DataFrame, folder: str, name: str, order_by: str, header: list[str]) -> DataFrame:
    """Write one plain CSV file per value of ``name``, ``<folder>/<value>.csv``, with the ``header`` columns.

    The rows of a file are in the order of ``order_by``.  One task writes a file from rows that Spark has sorted,
    so it holds few of them at a time however large the file is.  It writes under a temporary name and renames the
    finished file, so a file under its final name is whole; a task that runs again puts the same file there.
    Returns the list of files, which is written beside the folder: ``name``, ``path`` inside the folder, ``n_rows``,
    ``length`` and ``sha256``.
    """
    spark = df.sparkSession
    first = (",".join(header) + "\r\n").encode()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = FileSystem.from_uri(folder)
        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(),
                                                       strict=True))
        for value, lines in groupby(rows, key=lambda row: row[0]):
            target = f"{top}/{value}.csv"
            part = f"{target}.{uuid.uuid4().hex}.part"
            store.create_dir(target.rsplit("/", 1)[0], recursive=True)
            digest, n_rows, length = hashlib.sha256(first), 0, len(first)
            with store.open_output_stream(part, compression=None, buffer_size=1 << 20) as out:
                out.write(first)
                for _, line in lines:
                    out.write(line)
                    digest.update(line)
                    n_rows, length = n_rows + 1, length + len(line)
            store.move(part, target)
            yield pa.RecordBatch.from_pylist([{name: value, "path": f"{value}.csv", "n_rows": n_rows, "length": length,
                                               "sha256": digest.hexdigest()}])

    lines = df.select(name, order_by, csv_line(header).alias("line")).repartition(name).sortWithinPartitions(name, order_by)
    listing = f"{folder.rstrip('/')}-files"
    lines.select(name, "line").mapInArrow(write, f"{name} string, path string, n_rows long, length long, sha256 string").write.parquet(listing)
    return spark.read.parquet(listing)


def new_version() -> str:
    """A sortable, unique version name: UTC time plus a random suffix."""
    now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class LedgerStore:
    """Versioned tables under ``root``: ``<root>/<table>/v=<version>``.

    A run writes its tables, then ``publish`` writes ``<root>/_published/v=<version>``
    naming them - last, so a stopped run is never visible.  A table version is
    either a full copy (``tables``) or rows appended to the previous content
    (``appended``); ``read`` returns the newest full copy (or the given base
    table) plus every published append after it.
    """

    MARKER_SCHEMA = "version string, tables array<string>, appended array<string>, note string"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str, version: str) -> str:
        return f"{self.root}/{table}/v={version}"

    def write(self, df: DataFrame, table: str, version: str,
              sort_by: list[str] | None = None) -> str:
        """Write one table version, key-sorted when ``sort_by`` is given.

        Range partitioning on the key plus a sort inside each file lets readers
        skip row groups by min/max statistics on the key.
        """
        out = df
        if sort_by:
            out = out.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
        path = self.path(table, version)
        out.write.mode("errorifexists").parquet(path)
        return path

    def publish(self, version: str, tables: list[str], appended: list[str] = (),
                note: str = "") -> None:
        marker = self.spark.createDataFrame(
            [(version, list(tables), list(appended), note)], self.MARKER_SCHEMA)
        marker.coalesce(1).write.mode("errorifexists").json(f"{self.root}/_published/v={version}")

    def markers(self) -> list:
        """Published runs, oldest first (one small row per run)."""
        try:
            df = self.spark.read.schema(self.MARKER_SCHEMA).json(f"{self.root}/_published")
            return sorted(df.collect(), key=lambda r: r.version)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return []
            raise

    def latest_version(self, table: str) -> str | None:
        full = [m.version for m in self.markers() if table in (m.tables or [])]
        return full[-1] if full else None

    def read(self, table: str, base: DataFrame | None = None) -> DataFrame | None:
        markers = self.markers()
        full = [i for i, m in enumerate(markers) if table in (m.tables or [])]
        parts = []
        start = 0
        if full:
            start = full[-1]
            parts.append(self.spark.read.parquet(self.path(table, markers[start].version)))
            start += 1
        elif base is not None:
            parts.append(base)
        appended = [self.path(table, m.version) for m in markers[start:] if table in (m.appended or [])]
        if appended:  # one scan, however many runs have appended
            parts.append(self.spark.read.option("mergeSchema", "true").parquet(*appended))
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        return out
