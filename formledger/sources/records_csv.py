"""Headed record CSV files: all-text rows with their source file and line order.

Spark's CSV reader does the parsing (quoted fields, embedded line breaks with
``multi_line``, CRLF); no type is inferred, and empty and missing cells are
both read as ''.  A row's number inside its file comes from the order the
reader produced it: with ``multi_line`` a file is never split, so its rows are
consecutive in ``monotonically_increasing_id`` and the file's smallest id marks
row 1.  The per-file minimum is one row per file; it is broadcast within the
bounds for that, so the records themselves are not shuffled.  The rows are checkpointed before numbering, so both uses of
the ids see one read of the files.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formledger.operators.joins import bounded_broadcast
from formledger.session import shared_dir
from formledger.sources.inbound import relative_to

# Reader options: a header per file, double-quote quoting and escaping, no
# trimming, no type inference.
READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    "encoding": "UTF-8",
}


def read_records_csv(spark: SparkSession, folder: str, multi_line: bool = True,
                     glob: str = "*.csv") -> DataFrame:
    """Read every CSV under ``folder``: ``source_file``, ``row_no`` (1-based), then the
    header's columns as text.

    Files in one folder are expected to share a header; ``enforceSchema`` is
    off, so a file whose header differs fails the read instead of shifting
    values between columns.  ``multi_line=False`` lets Spark split very large
    files across tasks, at the price of quoted line breaks and of row
    numbers, which are then NULL.
    """
    reader = (spark.read.options(**READ_OPTIONS).option("multiLine", str(multi_line).lower())
              .option("pathGlobFilter", glob).option("recursiveFileLookup", "true"))
    raw = reader.csv(folder)
    columns = raw.columns
    path = F.url_decode(F.col("_metadata.file_path"))
    texts = [F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns]
    with_file = raw.select(relative_to(path, folder).alias("source_file"), *texts)
    if not multi_line:
        return with_file.select("source_file", F.lit(None).cast("long").alias("row_no"), *columns)
    shared_dir(spark)
    ordered = with_file.withColumn("_pos", F.monotonically_increasing_id()).checkpoint(eager=True)
    firsts = ordered.groupBy("source_file").agg(F.min("_pos").alias("_first"))
    return ordered.join(bounded_broadcast(firsts), "source_file").select(
        "source_file", (F.col("_pos") - F.col("_first") + 1).alias("row_no"), *columns)


def _decoder(columns: list[str]):
    names = ["source_file", "row_no", "header", *columns]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(sys.maxsize)
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                text = io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", errors="replace", newline="")
                lines = (fields for fields in csv.reader(text) if fields)
                header = next(lines, [])
                places = [header.index(c) if c in header else None for c in columns]
                rows = [(path, 0, header, *[None] * len(columns))]
                for n, fields in enumerate(lines, 1):
                    rows.append((path, n, None, *[None if i is None else fields[i] if i < len(fields) else ""
                                                  for i in places]))
                    if len(rows) >= 10_000:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=names)
    return decode


def decode_record_files(files: DataFrame, columns: list[str]) -> DataFrame:
    """Records of headed CSV files (``path``, ``content``) whose headers may differ.

    Returns ``source_file``, ``row_no`` and ``columns`` as text, found by name in any order; a column
    that a file lacks is NULL, a missing cell ''.  Row 0 of each file holds its column names in
    ``header``.  Files are UTF-8, blank lines are skipped.
    """
    kinds = ", ".join(f"{c} string" for c in columns)
    return files.select("path", "content").mapInPandas(
        _decoder(columns), f"source_file string, row_no long, header array<string>, {kinds}")
