"""Packing tokenised documents into sequences of a fixed length with as little padding as possible.

Only lengths matter for a packing, and there are at most ``capacity`` of them, so the plan is made
from a table of counts per length whose size does not grow with the corpus.  The plan repeatedly
takes the longest length left and looks up one, two or three other lengths whose sum is exactly the
gap, under the counts still available; a gap that nothing fills exactly is filled best-fit, largest
piece first.  Each step uses a combination as often as the counts allow.

Each piece then takes the place that its rank among the pieces of its length has in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formledger.llm.staging import staged
from formledger.llm.tokens import encoder, tokenizer_json
from formledger.sources.tables import read_table

CAPACITY = 2048
END_ID = 0
BATCH_CHARS = 4_000_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut those longer than ``capacity``.

    ``tokenizer`` is the text of a tokenizer file.  Returns a row per piece: ``doc_id``,
    ``piece`` (from 0), ``start`` (ids before it), ``length`` and the CRC-32 of its ids.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)  # one file of fixed size
    end = np.array([end_id], dtype="<u4").tobytes()

    def chunks(batch: pa.RecordBatch) -> Iterator[tuple[list, list[str]]]:
        """Parts of the batch with a bounded number of characters, or one text."""
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids.append(doc_id)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size > BATCH_CHARS:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(spec.value).encode
        for batch in batches:
            for doc_ids, texts in chunks(batch):
                rows = []
                for doc_id, raw in zip(doc_ids, encode(texts), strict=True):
                    raw += end
                    for k, lo in enumerate(range(0, len(raw) // 4, capacity)):
                        part = raw[4 * lo:4 * (lo + capacity)]
                        rows.append((doc_id, k, lo, len(part) // 4, zlib.crc32(part)))
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def _exact_fill(free: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths that add up to ``gap``; the fewest and longest win."""
    if free[gap] > 0:
        return [gap]

    def two(total: int) -> tuple[int, int] | None:
        big = np.arange(total - 1, (total - 1) // 2, -1)
        small = total - big
        ok = np.flatnonzero((free[big] > 0) & (free[small] > (big == small)))
        return (int(big[ok[0]]), int(small[ok[0]])) if len(ok) else None

    if gap > 1 and (pair := two(gap)):
        return list(pair)
    for first in np.flatnonzero(free[:max(gap - 1, 0)] > 0)[::-1].tolist():
        if 3 * first < gap:
            break
        free[first] -= 1
        pair = two(gap - first)
        free[first] += 1
        if pair:
            return [first, *pair]
    return None


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how many sequences use each, from the pieces per length.

    Every piece is used exactly once, and no combination is longer than ``capacity``.
    """
    free = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        free[length] = n
    plan = []
    for longest in range(capacity, 0, -1):
        while free[longest] > 0:
            free[longest] -= 1
            chosen, gap = [longest], capacity - longest
            while gap:
                fits = np.flatnonzero(free[:gap + 1] > 0)
                if not len(fits):
                    break
                for length in _exact_fill(free, gap) or [int(fits[-1])]:
                    chosen.append(length)
                    free[length] -= 1
                    gap -= length
            sizes, uses = np.unique(chosen, return_counts=True)
            more = int((free[sizes] // uses).min())
            free[sizes] -= more * uses
            plan.append((chosen, more + 1))
    return plan


def _places(plan: list[tuple[list[int], int]]) -> pd.DataFrame:
    """Where the plan puts runs of pieces: by length and rank, the first sequence and the offset."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length, used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"]).sort_values(["length", "first"])


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id``, ``piece``, ``length``, ...).

    Sequences are numbered from 0 and filled without gaps from offset 0.  Pieces of one length
    are ranked within many hashed parts, so a length that most pieces have is no single group.
    """
    spark = pieces.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    sizes = staged(salted.groupBy("length", "part").agg(F.count("*").alias("n")), "lengths")
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.sparkContext.broadcast(_places(plan_packing(counts, capacity)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    nth = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece"))
    ranked = (salted.withColumn("nth", nth).join(earlier, ["length", "part"])
              .select(*pieces.columns, (F.col("earlier") + F.col("nth") - 1).alias("rank")))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs = places.value
        starts = (runs["length"].to_numpy() << 48) + runs["first"].to_numpy()
        for rows in batches:
            at = np.searchsorted(starts, (rows["length"].to_numpy() << 48) + rows["rank"].to_numpy(), "right") - 1
            run = runs.iloc[at]
            rows["sequence_id"] = run["sequence"].to_numpy() + rows["rank"].to_numpy() - run["first"].to_numpy()
            rows["offset"] = run["offset"].to_numpy()
            yield rows.drop(columns="rank")

    kinds = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    return ranked.mapInPandas(place, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pack whole documents (``doc_id``, ``text``) into sequences of at most ``capacity`` ids.

    NULL and empty texts are the single id ``end_id``.  Returns a row per piece: ``doc_id``,
    ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.  Repeated rows
    are packed as often as they occur; an empty table gives no rows.
    """
    return pack(staged(token_pieces(docs, tokenizer, capacity, end_id), "pieces"), capacity)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, tables, "documents", ["doc_id", "text"]), tokenizer_json())
