"""Ranking documents for a list of items by the terms they share, with the search turned around.

The items are few and the documents many, so the inverted index is built over the items' terms and
broadcast.  Each task streams its documents through it: a document's term counts meet the items that hold
those terms, and each item keeps a heap of its best documents.  The heaps of all tasks are merged last.
Items come in blocks of bounded size, one pass over the documents for each.

Scores are whole numbers.  A term weighs floor(1000 ln((2N + 2) / (2 df + 1))) in a table of N documents of
which df hold it, and counts 10^9 tf / (1000 tf + 8 m) for a document that has it tf times, where m grows
from 10 by 90 times the document's length over the mean length.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formledger.llm.staging import staged
from formledger.sources.tables import read_table

MOST_RESULTS = 10
BLOCK_BYTES = 4_000_000
SCORED_AT_ONCE = 4_000_000
MERGE_PARTS = 32
# Letters and digits of ASCII and all bytes beyond it make terms; A-Z count as a-z.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, repeats included."""
    return (text or b"").translate(TERM_BYTES).split()


@dataclass
class ItemIndex:
    """Inverted index of a block of items: the places in ``items`` that hold each term, and its weight."""

    items: list
    rows: dict[bytes, int]
    starts: np.ndarray
    postings: np.ndarray
    weights: np.ndarray
    documents: int
    all_terms: int


def term_statistics(docs: DataFrame, wanted: set[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents with a term, terms in all of them, and how many documents hold each of ``wanted``."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)  # the terms of one block of items

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n_docs, n_terms = Counter(), 0, 0
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                words = terms(text.as_py())
                n_docs += bool(words)
                n_terms += len(words)
                found.update(shared.value.intersection(words))
        keys = [None, *found]
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array([n_docs, *found.values()], pa.int64()),
                                          pa.array([n_terms] + [0] * len(found), pa.int64())], names=["term", "docs", "terms"])

    rows = docs.select("text").mapInArrow(count, "term binary, docs long, terms long").groupBy("term").agg(
        F.sum("docs").alias("docs"), F.sum("terms").alias("terms")).collect()
    shared.unpersist()
    whole = next((r for r in rows if r.term is None), None)
    return (whole.docs if whole else 0), (whole.terms if whole else 0), {bytes(r.term): r.docs for r in rows if r.term is not None}


def build_index(items: list[tuple[object, set[bytes]]], documents: int, all_terms: int, held: dict[bytes, int]) -> ItemIndex:
    """Index ``items`` (id, terms) by the terms that some document holds."""
    places: dict[bytes, list[int]] = {term: [] for term in held}
    for k, (_, wanted) in enumerate(items):
        for term in wanted & held.keys():
            places[term].append(k)
    sizes = [len(p) for p in places.values()]
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * held[t] + 1))) for t in places]
    return ItemIndex([i for i, _ in items], {t: k for k, t in enumerate(places)}, np.cumsum([0, *sizes]),
                     np.array([k for p in places.values() for k in p], dtype=np.int64), np.array(weights, dtype=np.int64),
                     documents, all_terms)


def _score(index: ItemIndex, batch: list[tuple[object, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Scores of each document of ``batch`` (rows) for each item (columns), and the documents' ids."""
    owner, rows, times, lengths, get = [], [], [], [], index.rows.get
    for k, (_, text) in enumerate(batch):
        words = terms(text)
        lengths.append(10 + 90 * len(words) * index.documents // max(index.all_terms, 1))
        counts = Counter(row for word in words if (row := get(word)) is not None)
        owner += [k] * len(counts)
        rows += counts
        times += counts.values()
    owner, row, tf = (np.array(x, dtype=np.int64) for x in (owner, rows, times))
    part = index.weights[row] * (1_000_000_000 * tf // (1000 * tf + 8 * np.array(lengths, dtype=np.int64)[owner]))
    scores = np.zeros(len(batch) * len(index.items), dtype=np.int64)
    uses = np.diff(index.starts)[row]
    done, low = np.cumsum(uses), 0
    while low < len(row):  # a bounded number of postings at a time
        high = max(low + 1, int(np.searchsorted(done, (done[low - 1] if low else 0) + SCORED_AT_ONCE, "right")))
        n = uses[low:high]
        place = np.arange(n.sum()) + np.repeat(index.starts[row[low:high]] - (np.cumsum(n) - n), n)
        np.add.at(scores, np.repeat(owner[low:high] * len(index.items), n) + index.postings[place], np.repeat(part[low:high], n))
        low = high
    return scores.reshape(len(batch), -1), np.array([i for i, _ in batch], dtype=np.int64)


def _best_documents(index, most: int):
    """Stream documents through the broadcast ``index`` and return the heaps of the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        items = index.value.items
        heaps: list[list[tuple[int, int]]] = [[] for _ in items]
        at_once = max(1, SCORED_AT_ONCE // max(len(items), 1))

        def add(batch: list[tuple[object, bytes]]) -> None:
            scores, ids = _score(index.value, batch)
            least = np.array([h[0][0] if len(h) == most else 1 for h in heaps])
            if len(batch) > most:  # only the best of the batch can enter a heap
                least = np.maximum(least, np.partition(scores, len(batch) - most, axis=0)[len(batch) - most])
            doc, item = np.nonzero(scores >= least)
            order = np.lexsort((ids[doc], -scores[doc, item], item))
            doc, item = doc[order], item[order]
            nth = np.arange(len(item)) - np.searchsorted(item, item)
            for d, i in zip(doc[nth < most].tolist(), item[nth < most].tolist(), strict=True):
                entry = (int(scores[d, i]), -int(ids[d]))
                if len(heaps[i]) < most:
                    heapq.heappush(heaps[i], entry)
                else:
                    heapq.heappushpop(heaps[i], entry)

        rows, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
                rows.append((doc_id, text.as_py()))
                size += len(rows[-1][1] or b"")
                if size >= BLOCK_BYTES or len(rows) >= at_once:
                    add(rows)
                    rows, size = [], 0
        if rows:
            add(rows)
        found = [(k, -d, s) for k, heap in enumerate(heaps) for s, d in heap]
        yield pa.RecordBatch.from_pylist([dict(zip(("item", "doc_id", "score"), r, strict=True)) for r in found], pa.schema(
            [("item", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())]))
    return run


def rank_documents(docs: DataFrame, items: DataFrame, most: int = MOST_RESULTS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``most`` best documents (``doc_id``, ``text``) for each item (``item_id``, ``text``).

    Terms are runs of ASCII letters and digits and of any other characters beyond ASCII, in lower case for
    A-Z.  Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, highest score first, equal ones by
    ``doc_id``; scores are above 0, so an item can have fewer rows or none.  Rows with the same ``item_id`` are
    one item with the terms of all.  Repeated documents are ranked as often as they occur; documents without
    an id count in the statistics but are not returned.  NULL and empty texts have no terms.  ``doc_id`` is a
    whole number.
    """
    spark = docs.sparkSession
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    ranked = []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text").collect()
        wanted: dict[object, set[bytes]] = {}
        for row in rows:
            wanted.setdefault(row.item_id, set()).update(terms((row.text or "").encode()))
        n_docs, n_terms, held = term_statistics(docs, set().union(*wanted.values()))
        index = spark.sparkContext.broadcast(build_index(list(wanted.items()), n_docs, n_terms, held))
        found = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _best_documents(index, most), "item long, doc_id long, score long")
        # heaps are merged in parts first, so no task gets a row of every task's heap of an item
        order = [F.desc("score"), "doc_id"]
        for part in (["item", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_PARTS))], ["item"]):
            found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*part).orderBy(*order))).filter(
                F.col("rank") <= most)
        names = spark.createDataFrame(list(enumerate(wanted)), f"item long, item_id {dict(items.dtypes)['item_id']}")
        ranked.append(staged(found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"), "ranked"))
        index.unpersist()
    return reduce(DataFrame.union, ranked)


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents of the whole ``documents`` table that are lexically closest to each ``benchmark`` item."""
    return rank_documents(read_table(spark, tables, "documents", ["doc_id", "text"]),
                          read_table(spark, tables, "benchmark", ["item_id", "text"]))
