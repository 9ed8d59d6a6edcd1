"""Returned workbooks (.xlsx): the first sheet's rows, named by its header row.

Spark has no spreadsheet source, so each workbook is decoded on the executor
that holds its bytes, with ``zipfile`` and streaming XML parsing (rows are
emitted as they are parsed, never a whole sheet in memory).  The first sheet
is the first one in workbook order; shared and inline strings, skipped cells
and whole numbers (written without ``.0``) are handled.  A workbook is one
file and cannot be split, so each is decoded by one task; many workbooks
spread over many tasks.

Nearly all of a sheet's text is cells of one plain form, which a pattern reads
several times faster than an XML parser builds them.  The parser takes over at
the first row that holds anything else, and always reads the sheet's end.

The column set is found by a first, light pass that decodes only each
workbook's header row; the union of header names is small and fixed by the
vendor's layout.
"""

from __future__ import annotations

import html
import io
import re
import zipfile
import zlib
from collections.abc import Generator, Iterator
from functools import lru_cache
from itertools import islice, zip_longest
from typing import BinaryIO
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"([A-Z]+)(\d+)")

# The plain form: a UTF-8 sheet without comments, rows with nothing but cells, cells with one value or inline text.
_HEAD = re.compile(rb"""(\xef\xbb\xbf)?(<\?xml version=["']1\.0["']( encoding=["'](?i:utf-8)["'])?( standalone=["']\w+["'])?\s*\?>\s*)?"""
                   rb'<worksheet( [^<>]*)? xmlns="%b"[^<>]*>[^!?]*<sheetData>' % re.escape(_MAIN[1:-1].encode()))
_ROW = re.compile(r'\s*<row(?: r="([0-9]+)")?(?: [\w:]+="[^"<&]*")*>')
_CHARACTERS = r"[^<>&\x00-\x08\x0b-\x1f\ufffe\uffff]"
_CELL = re.compile(rf'<c r="([A-Z]+)[0-9]+"(?: s="[0-9]+")?(?: t="inlineStr"><is><t(?: xml:space="preserve")?>'
                   rf'({_CHARACTERS}*+(?:&(?:amp|lt|gt|quot|apos);{_CHARACTERS}*+)*+)</t></is>'
                   rf'|(?: t="(s|str|e|b|n)")?><v>({_CHARACTERS}++)</v>)</c>')
_CHUNK = 1 << 16

# What reading a damaged, encrypted or foreign file as a workbook raises.
UNREADABLE = (zipfile.BadZipFile, zlib.error, ET.ParseError, AttributeError, EOFError, LookupError, RuntimeError,
              TypeError, ValueError)


def _first_sheet(z: zipfile.ZipFile) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = book.find(f"{_MAIN}sheets")[0]
    rid = sheet.get(f"{_REL}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    raise ValueError("workbook names no first sheet")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    out = []
    for si in root.iter(f"{_MAIN}si"):
        runs = [t.text or "" for t in si.iter(f"{_MAIN}t")]
        out.append("".join(runs))
    return out


@lru_cache(maxsize=1 << 15)
def _column(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _number_text(text: str) -> str:
    value = float(text)
    return str(int(value)) if value.is_integer() else repr(value)


def _value(kind: str | None, text: str, strings: list[str]) -> str:
    if kind == "s":
        return strings[int(text)]
    if kind in ("str", "e", "b"):
        return text
    return _number_text(text)


def _cell(c: ET.Element, strings: list[str]) -> str:
    kind = c.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in c.iter(f"{_MAIN}t"))
    v = c.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return ""
    return _value(kind, v.text, strings)


def _plain_row(xml: str, strings: list[str]) -> tuple[int, list[str]] | None:
    """Number and cell texts of a row (without its end tag), or None if it is not of the plain form."""
    start, *parts = _CELL.split(xml)
    row = _ROW.fullmatch(start)
    if row is None or any(parts[4::5]):
        return None
    values: list[str] = []
    for letters, inline, kind, value in zip(parts[::5], parts[1::5], parts[2::5], parts[3::5]):
        if inline is None:
            text = _value(kind, value, strings)
        else:
            text = html.unescape(inline) if "&" in inline else inline
        at = _column(letters)
        if at < len(values):
            values[at] = text
            continue
        while at > len(values):
            values.append("")
        values.append(text)
    return int(row.group(1) or 0), values


def _plain_rows(sheet: BinaryIO, strings: list[str]) -> Generator[tuple[int, list[str]], None, bytes]:
    """The sheet's leading rows of the plain form; returns the XML that is read but not used, as a sheet's start."""
    head, start, data = sheet.read(_CHUNK).partition(b"<sheetData>")
    head += start
    if not _HEAD.fullmatch(head):
        return head + data
    while True:
        whole, end, rest = data.rpartition(b"</row>")
        if end:
            try:
                rows = whole.decode().split("</row>")
            except UnicodeDecodeError:
                return head + data
            for i, xml in enumerate(rows):
                row = _plain_row(xml, strings)
                if row is None:
                    return head + "</row>".join(rows[i:]).encode() + end + rest
                yield row
        chunk = sheet.read(_CHUNK)
        if not chunk:
            return head + rest
        data = rest + chunk


class _Continued:
    """A file whose first part was read before."""

    def __init__(self, first: bytes, file: BinaryIO):
        self.first, self.file = first, file

    def read(self, size: int) -> bytes:
        first, self.first = self.first, b""
        return first or self.file.read(size)


def sheet_rows(data: bytes) -> Iterator[tuple[int, list[str]]]:
    """(sheet row number, cell texts) of the first sheet, skipped cells as ''."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        strings = _shared_strings(z)
        with z.open(_first_sheet(z)) as sheet:
            left = yield from _plain_rows(sheet, strings)
            for _, elem in ET.iterparse(_Continued(left, sheet)):
                if elem.tag != f"{_MAIN}row":
                    continue
                values: dict[int, str] = {}
                for i, c in enumerate(elem.iter(f"{_MAIN}c")):
                    ref = _REF.match(c.get("r") or "")
                    values[_column(ref.group(1)) if ref else i] = _cell(c, strings)
                width = max(values) + 1 if values else 0
                yield int(elem.get("r") or 0), [values.get(i, "") for i in range(width)]
                elem.clear()


def _headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        paths, positions, names = [], [], []
        for path, content in zip(pdf["path"], pdf["content"]):
            for _, cells in sheet_rows(bytes(content)):
                for i, name in enumerate(cells):
                    paths.append(path)
                    positions.append(i)
                    names.append(name)
                break
        yield pd.DataFrame({"path": paths, "position": pd.Series(positions, dtype="int64"),
                            "name": names})


def _decoder(columns: list[str], arrival: bool):
    names = ["source_file", *(["received_at"] if arrival else []), "row_no", *columns]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            times = [pdf["modificationTime"]] if arrival else []
            for path, content, *at in zip(pdf["path"], pdf["content"], *times):
                rows = sheet_rows(bytes(content))
                header_row, header = next(rows, (0, []))
                places = {name: i for i, name in enumerate(header)}
                while part := list(islice(rows, 10_000)):
                    numbers, cells = zip(*part)
                    texts = list(zip_longest(header, *cells, fillvalue=""))
                    values = [path, *at, [number - header_row for number in numbers],
                              *[texts[places[c]][1:] if c in places else None for c in columns]]
                    yield pd.DataFrame(dict(enumerate(values))).set_axis(names, axis=1)
    return decode


def decode_workbooks(files: DataFrame, columns: list[str] | None = None, arrival: bool = False) -> DataFrame:
    """Decode binary workbook rows (``path``, ``content``) into sheet rows.

    Output: ``source_file`` (the path), ``row_no`` (data row, 1-based) and one
    text column per header name; a column a workbook lacks is NULL.  With
    ``columns`` the header pass is skipped.  With ``arrival`` the file's ``modificationTime``
    follows ``source_file`` as ``received_at``.
    """
    files = files.select("path", "content", *(["modificationTime"] if arrival else []))
    if columns is None:
        heads = files.mapInPandas(_headers, "path string, position long, name string")
        first_seen = (heads.filter(F.col("name") != "").groupBy("name")
                      .agg(F.min(F.struct("path", "position")).alias("first"))
                      .orderBy("first").select("name"))
        columns = [r.name for r in first_seen.collect()]
    schema = T.StructType([T.StructField("source_file", T.StringType()),
                           *([T.StructField("received_at", T.TimestampType())] if arrival else []),
                           T.StructField("row_no", T.LongType()),
                           *[T.StructField(c, T.StringType()) for c in columns]])
    return files.mapInPandas(_decoder(columns, arrival), schema)


def _open_sheets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["source_file", "received_at", "row_no", "cells", "problem"]
    for pdf in batches:
        for path, at, content in zip(pdf["path"], pdf["modificationTime"], pdf["content"]):
            rows = []
            try:
                for n, (_, cells) in enumerate(sheet_rows(bytes(content))):
                    rows.append((path, at, n, cells, None))
                    if len(rows) >= 10_000:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
            except UNREADABLE:
                rows.append((path, at, None, None, "unreadable_file"))
            if rows:
                yield pd.DataFrame(rows, columns=names)


def open_sheets(files: DataFrame) -> DataFrame:
    """First sheets of workbooks of any layout (``path``, ``modificationTime``, ``content``).

    Returns ``source_file``, ``received_at``, ``row_no`` (0 is the header row), ``cells`` (texts) and
    ``problem``: a workbook that cannot be read to its end has a row of its own that says so.
    """
    return files.select("path", "modificationTime", "content").mapInPandas(
        _open_sheets, "source_file string, received_at timestamp, row_no long, cells array<string>, problem string")


def read_workbooks(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Decode every ``.xlsx`` under ``folder`` (recursively); paths stay as Spark lists them.

    The rows carry ``received_at``, so the returns and QC jobs take them as they are.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(folder))
    return decode_workbooks(files, columns, arrival=True)
