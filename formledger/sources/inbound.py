"""The landing folder as a table of files: path, modificationTime, length, content.

``landing_folder`` gives the same columns for a real folder, so these readers accept either.  Paths are relative to the
landing root.  Only the job that needs the bytes selects ``content``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formledger.functions.text import utf8_lines
from formledger.session import shared_dir
from formledger.sources.tables import read_table

COUNTY_FILE = "geo/national_county.txt"
READ_BYTES = 32 << 20
TASK_BYTES = 128 << 20


def inbound_files(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    return read_table(spark, tables, "inbound_files", list(columns) if columns else None)


def _list_folders(root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, top = FileSystem.from_uri(root)
        top = top.rstrip("/")
        for pdf in batches:
            for folder in pdf["path"]:
                found = store.get_file_info(FileSelector(f"{top}/{folder}".rstrip("/")))
                yield pd.DataFrame({
                    "path": pd.Series([f.path[len(top) + 1:] for f in found], dtype="object"),
                    "is_folder": pd.Series([f.type == FileType.Directory for f in found], dtype="bool"),
                    "modificationTime": pd.to_datetime(pd.Series([f.mtime for f in found], dtype="object"), utc=True),
                    "length": pd.Series([f.size or 0 for f in found], dtype="int64")})
    return run


def _read_files(root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, top = FileSystem.from_uri(root)
        for pdf in batches:
            # parts of the batch with a bounded number of bytes, or one file
            for _, part in pdf.groupby(pdf["length"].cumsum() // READ_BYTES, sort=False):
                contents = []
                for path in part["path"]:
                    with store.open_input_stream(f"{top.rstrip('/')}/{path}", compression=None) as f:
                        contents.append(f.read())
                yield part.assign(content=contents)
    return run


def landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` at any depth: ``path`` relative to it, ``modificationTime``, ``length``, ``content``.

    Hidden and empty files count, which Spark's own file sources leave out, and names stay as they
    are.  Folders are listed level by level by Spark tasks, and files are then read by as many
    tasks as their total size needs.  ``root`` is a path or URI of a store that pyarrow reads
    and every executor reaches.
    """
    shared_dir(spark)
    folders, levels = spark.createDataFrame([("",)], "path string"), []
    while not folders.isEmpty():
        levels.append(folders.repartition(spark.sparkContext.defaultParallelism, "path").mapInPandas(
            _list_folders(root), "path string, is_folder boolean, modificationTime timestamp, length long").checkpoint())
        folders = levels[-1].filter("is_folder").select("path")
    files = reduce(DataFrame.union, levels).filter("not is_folder").drop("is_folder")
    size = files.agg(F.sum("length")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, size // TASK_BYTES)
    return files.repartition(tasks, "path").mapInPandas(
        _read_files(root), "path string, modificationTime timestamp, length long, content binary")


def relative_to(path: Column, root: str) -> Column:
    """The part of a listed file path below ``root`` (scheme and slashes ignored)."""
    tail = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:/*", "/", root.rstrip("/"))
    rel = F.regexp_extract(path, r"^.*?\Q" + tail + r"\E/(.*)$", 1)
    return F.when(rel != "", rel).otherwise(path)


def file_lines(files: DataFrame, path: str) -> DataFrame:
    """(line_no, line) of one text file of the table, 0-based, split on line feeds."""
    return (files.filter(F.col("path") == F.lit(path))
            .select(F.posexplode(utf8_lines(F.col("content"))).alias("line_no", "line")))


def _manifest_rows(batches):
    """mapInPandas body: (drop, text) of manifest files -> one row per data row."""
    import csv
    import io


    for pdf in batches:
        drops, rows, names = [], [], []
        for drop, text in zip(pdf["drop"], pdf["text"]):
            if text is None:
                continue
            reader = csv.reader(io.StringIO(text, newline=""))
            header = next(reader, None)
            if header is None:
                continue
            col = header.index("Batch Name") if "Batch Name" in header else None
            n = 0
            for fields in reader:
                if not fields:
                    continue
                n += 1
                drops.append(drop)
                rows.append(n)
                names.append(fields[col] if col is not None and col < len(fields) else None)
        yield pd.DataFrame({"drop": pd.Series(drops, dtype="object"),
                            "row_no": pd.Series(rows, dtype="int64"),
                            "batch_name": pd.Series(names, dtype="object")})


MANIFEST_ROW_SCHEMA = "drop string, row_no long, batch_name string"


def manifest_rows(manifests: DataFrame) -> DataFrame:
    """Parse paper manifests (columns ``drop``, ``text``) into (drop, row_no, batch_name).

    CSV with a header row, double-quote quoting, LF or CRLF line ends; rows are
    numbered from 1 in file order, blank lines skipped, extra columns ignored.
    Each manifest is one input row, parsed by Python's csv module on the
    executor that holds it.
    """
    return manifests.select("drop", "text").mapInPandas(_manifest_rows, MANIFEST_ROW_SCHEMA)
