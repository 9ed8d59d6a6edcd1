"""Exact nearest vectors by inner product, with whole blocks of vectors ruled out by their bounds.

The vectors of a task are put into blocks of similar ones.  Each block keeps the least and greatest value of
every component, which bound the score that any of its vectors can reach for a query, and its vectors as a
forward index.  A query takes the blocks in order of their bound, highest first, scores their vectors, and
stops as soon as the next bound is below its k-th best score so far.

Queries come in blocks of bounded size, one pass over the vectors for each.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formledger.llm.staging import staged
from formledger.sources.tables import read_table

MOST_RESULTS = 5
QUERY_BLOCK = 8_192
BLOCK_ROWS = 64
CHUNK_ROWS = 65_536
EXACT = 2 ** 53
SCALE = 256
QUERY_STEP = 50


class VectorBlocks:
    """Blocks of similar vectors with their bounds and forward index."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int = BLOCK_ROWS):
        # vectors near the same one of some evenly spaced rows come together
        centres = vectors[::max(1, len(vectors) // int(len(vectors) ** 0.5))].astype(float)
        near = np.argmax(vectors.astype(float) @ centres.T - (centres ** 2).sum(1) / 2, axis=1)
        order = np.argsort(near, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.starts = np.arange(0, len(ids), block_rows)
        self.low = np.minimum.reduceat(self.vectors, self.starts)
        self.high = np.maximum.reduceat(self.vectors, self.starts)
        self.block_rows = block_rows

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Highest score that a vector of each block (columns) can reach for each query (rows)."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query_id: int, query: np.ndarray, bounds: np.ndarray, heap: list[tuple[int, int]], most: int) -> int:
        """Put the best vectors for ``query`` into its heap of (score, -id); returns the blocks scored."""
        order = np.argsort(-bounds, kind="stable")
        done, step = 0, 1
        while done < len(order):
            least = heap[0][0] if len(heap) == most else None
            some = order[done:done + step]
            if least is not None:
                some = some[bounds[some] >= least]
            if not len(some):
                break
            rows = (self.starts[some][:, None] + np.arange(self.block_rows)).ravel()
            rows = rows[rows < len(self.ids)]
            scores, ids = self.vectors[rows] @ query, self.ids[rows]
            ok = ids != query_id
            if least is not None:
                ok &= scores >= least
            scores, ids = scores[ok], ids[ok]
            for k in np.lexsort((ids, -scores))[:most].tolist():
                entry = (int(scores[k]), -int(ids[k]))
                if len(heap) < most:
                    heapq.heappush(heap, entry)
                else:
                    heapq.heappushpop(heap, entry)
            done, step = done + len(some), 2 * step
        return done


def _matrix(vectors: list | pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` whole numbers; missing components are 0, further ones are left out."""
    lists = vectors if isinstance(vectors, pa.ListArray) else pa.array(vectors, pa.list_(pa.int64()))
    sizes = np.diff(lists.offsets.to_numpy())
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width), dtype=np.int64)
    row = np.repeat(np.arange(len(lists)), sizes)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row[place < width], place[place < width]] = flat[place < width]
    return out


def _search_task(shared, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = shared.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in query_ids]
        reach = int(np.abs(queries).max(initial=0)) * max(queries.shape[1], 1)

        def search(batches: list[pa.RecordBatch]) -> None:
            ids = np.concatenate([b.column(0).to_numpy() for b in batches])
            vectors = np.concatenate([_matrix(b.column(1), queries.shape[1]) for b in batches])
            # sums of this size are exact in floating point, which is many times faster
            kind = float if reach * int(np.abs(vectors).max(initial=0)) < EXACT else np.int64
            blocks, wanted = VectorBlocks(ids, vectors.astype(kind)), queries.astype(kind)
            for low in range(0, len(wanted), 1024):
                bounds = blocks.bounds(wanted[low:low + 1024])
                for k, row in enumerate(bounds, low):
                    blocks.search(query_ids[k], wanted[k], row, heaps[k], most)

        some, size = [], 0
        for batch in batches:
            if batch.num_rows:
                some.append(batch)
                size += batch.num_rows
            if size >= CHUNK_ROWS:
                search(some)
                some, size = [], 0
        if some:
            search(some)
        found = [(query_ids[k], -v, s) for k, heap in enumerate(heaps) for s, v in heap]
        columns = zip(*found, strict=True) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])
    return run


def top_vectors(vectors: DataFrame, queries: DataFrame, most: int = MOST_RESULTS, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``most`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have ``vec_id`` and ``vector``, an array of whole numbers.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, highest first, ties to the smaller ``vec_id``.  A query never finds rows with its
    own id.  Rows with a NULL id or vector take no part.  Of query rows that share an id, the one with the
    smallest vector counts; repeated rows of ``vectors`` are found as often as they occur.  Components beyond
    the query's count nothing.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    known = "vec_id is not null and vector is not null"
    asked = staged(queries.filter(known).groupBy(F.col("vec_id").cast("long").alias("query_id"))
                   .agg(F.min("vector").alias("vector")), "queries")
    blocks = max(1, -(-asked.count() // query_block))
    rows = vectors.filter(known).select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    ranked = []
    for block in range(blocks):
        some = asked.filter(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).collect()
        width = max((len(r.vector) for r in some), default=0)
        shared = spark.sparkContext.broadcast(([r.query_id for r in some], _matrix([r.vector for r in some], width)))
        found = rows.mapInArrow(_search_task(shared, most), "query_id long, vec_id long, score long")
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked.append(staged(found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)
                             .select("query_id", "rank", "vec_id", "score"), "nearest"))
        shared.unpersist()
    return reduce(DataFrame.union, ranked)


def whole_numbers(embedding: Column, scale: int = SCALE) -> Column:
    """Each component times ``scale``, rounded down; NULL when a component is NULL or not finite."""
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest rows of the whole ``embeddings`` table for every fiftieth one."""
    vectors = read_table(spark, tables, "embeddings", ["vec_id", "embedding"]).select(
        "vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return top_vectors(vectors, vectors.filter(F.col("vec_id") % QUERY_STEP == 0))
