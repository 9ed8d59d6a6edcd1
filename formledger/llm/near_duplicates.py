"""Exact Jaccard join of word-shingle sets, and the groups that its links form.

Finding candidates.  Two sets above the similarity differ in few shingles, at most ``d``.  Cut the
hash range into more than ``d`` parts: each differing shingle spoils one part, so some part is the
same in both.  Every set gives the hashes of its ``d + 1`` fullest parts, documents that share one
are candidates, and no link can be missed.  Documents read together are compared where they are read, and
a part that several of them have is sent on once.

Searching.  Candidates that hang together are searched with inverted lists.  For one set, all
members that hold at least ``T`` of its shingles are wanted.  The longest lists are set aside, the
short ones are merged with a heap, and only members found often enough there are looked up in the
long lists by binary search (DivideSkip).  Once a set's links have joined most members to one group,
only the others need a search of their own, so a large group of copies costs little more than one.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formledger.llm.shingles import mixed, shingle_sets, text_chunks
from formledger.llm.staging import SMALL_ROWS, components, staged
from formledger.operators.joins import bounded_broadcast
from formledger.sources.tables import read_table

GROWTH = 1.5
SPARE_PARTS = 1.3
GROUP_SHINGLES = 2_000_000


def _most_different(size: int, percent: int) -> int:
    """Shingles in which a set of ``size`` and any similar one can differ, at most."""
    return size * (100 - percent) // percent


def part_hashes(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the fullest parts of a set; two similar, unequal sets share at least one.

    The number of parts depends on the size level of the larger set of a pair, so a set close to
    the next level gives its parts for both.
    """
    size = len(shingles)
    differ = _most_different(size, percent)
    if not differ:
        return np.empty(0, dtype=np.uint64)  # only an equal set is similar
    found = []
    level = math.ceil(math.log(size, GROWTH))
    for at in range(level, math.ceil(math.log(size * 100 // percent, GROWTH)) + 1):
        parts = math.ceil(SPARE_PARTS * _most_different(math.ceil(GROWTH ** at), percent)) + 1
        part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        counts = np.bincount(part.astype(np.int64), minlength=parts)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(shingles), dtype=np.uint64)])
        ends = np.cumsum(counts)
        chosen = np.argsort(-counts, kind="stable")[:differ + 1]  # of equally full parts, the first ones
        content = sums[ends[chosen]] - sums[ends[chosen] - counts[chosen]]
        found.append(mixed(content + mixed(chosen.astype(np.uint64) + np.uint64(at << 40))))
    return np.concatenate(found)


def _lists(values: np.ndarray, owner: np.ndarray, count: int) -> pa.ListArray:
    """One list for each of ``count`` owners; ``owner`` is sorted."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(count + 1)), pa.int32()), pa.array(values))


def _set_rows(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in text_chunks(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sizes, first, second, parts = [], [], [], []
                for doc_id, shingles in zip(ids, shingle_sets(texts, words), strict=True):
                    sizes.append(len(shingles))
                    first.append(int(shingles.sum().astype(np.int64)))
                    second.append(int(mixed(shingles).sum().astype(np.int64)))
                    parts.append(part_hashes(shingles if doc_id is not None else shingles[:0], percent).astype(np.int64))
                hashes, owner = np.concatenate(parts), np.repeat(np.arange(len(ids)), [len(p) for p in parts])
                _, begin, which = np.unique(hashes, return_index=True, return_inverse=True)
                again = begin[which] != np.arange(len(hashes))
                links = np.unique(np.stack([owner[again], owner[begin[which[again]]]]), axis=1)
                numbers = np.array([i or 0 for i in ids], dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()),
                     pa.array(second, pa.int64()), _lists(hashes[~again], owner[~again], len(ids)),
                     _lists(numbers[links[1]], links[0], len(ids))],
                    names=["doc_id", "n_shingles", "h1", "h2", "parts", "near"])
    return run


def similar_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the positions of ``sets`` into the groups of all similar pairs.

    Not every pair is listed, but two positions are connected exactly when similar pairs
    connect them.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    elements, begin, counts = np.unique(values[order], return_index=True, return_counts=True)
    lists = owner[order]
    where = [np.searchsorted(elements, s) for s in sets]
    group = list(range(len(sets)))

    def top(x: int) -> int:
        while group[x] != x:
            group[x] = group[group[x]]
            x = group[x]
        return x

    links = []

    def search(q: int) -> None:
        size = len(sets[q])
        needed = -(-percent * size // 100)  # a similar set holds at least this many of the shingles
        by_length = where[q][np.argsort(counts[where[q]], kind="stable")]
        longest = int(counts[by_length[-1]])
        n_long = min(needed - 1, int(needed / (0.01 * math.log2(longest + 1) + 1)))
        short, long = by_length[:size - n_long], np.sort(by_length[size - n_long:])
        merged = heapq.merge(*[lists[begin[e]:begin[e] + counts[e]].tolist() for e in short])
        for other, hits in groupby(merged):
            if other == q or len(sets[other]) * 100 < percent * size or size * 100 < percent * len(sets[other]):
                continue
            shared = sum(1 for _ in hits)
            if shared < needed - n_long or top(other) == top(q):
                continue
            probe = np.minimum(np.searchsorted(where[other], long), len(where[other]) - 1)
            shared += int((where[other][probe] == long).sum())
            if 100 * shared >= percent * (size + len(sets[other]) - shared):
                links.append((q, other))
                group[top(q)] = top(other)

    # the set with the most common shingles is likely to be the one the others were copied from
    centre = int(np.argmax([counts[w].mean() for w in where]))
    search(centre)
    main = top(centre)
    for q in [x for x in range(len(sets)) if top(x) != main]:
        search(q)
    return links


def _search_groups(words: int, percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        chunks = text_chunks(rows["doc_id"].tolist(), rows["text"].tolist())
        links = similar_links([s for _, texts in chunks for s in shingle_sets(texts, words)], percent)
        ids = rows["doc_id"].to_numpy()
        return pd.DataFrame({"a": [ids[a] for a, _ in links], "b": [ids[b] for _, b in links]}, dtype="int64")
    return run


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                    group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose shingle sets are alike, directly or by a chain.

    Two documents link when the Jaccard similarity of their sets of ``words``-word shingles is at
    least ``percent``.  Returns a row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id of the group.  Equal sets are joined by their 128-bit sums
    and searched once.  Candidates with more than ``group_shingles`` shingles in all are cut into
    blocks, and every pair of blocks is searched in its own task.  Texts without words (NULL
    too) link with nothing.  Repeated rows are alike; an empty table gives no rows.
    """
    source = docs.select(F.col("doc_id").cast("long"), "text")
    rows = staged(source.mapInArrow(_set_rows(words, percent), "doc_id long, n_shingles long, h1 long, h2 long, "
                                    "parts array<long>, near array<long>"), "shingle-sets")
    key = ["n_shingles", "h1", "h2"]
    sets = staged(rows.filter("n_shingles > 0 and doc_id is not null").groupBy(*key)
                  .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")), "distinct-sets")
    repeats = staged(rows.select("doc_id", *key).join(sets.filter("n > 1"), key).filter("doc_id <> first_id")
                     .select("doc_id", "first_id").distinct(), "equal-sets")
    # the parts are by far the most rows, so they are moved once and each goes with its smallest id at once
    least = F.min("doc_id").over(Window.partitionBy("part"))
    apart = rows.select("doc_id", F.explode("parts").alias("part")).select(least.alias("a"), F.col("doc_id").alias("b"))
    shared = staged(apart.filter("a <> b").union(rows.select(F.explode("near").alias("a"), F.col("doc_id").alias("b")))
                    .distinct(), "shared-parts")
    for end in ("a", "b"):  # equal sets are searched once
        first = repeats.select(F.col("doc_id").alias(end), "first_id")
        shared = shared.join(first, end, "left").withColumn(end, F.coalesce("first_id", end)).drop("first_id")
    near = staged(components(shared.select("a", "b")), "candidates")

    member = near.join(rows.select(F.col("doc_id").alias("id"), "n_shingles").distinct(), "id")
    sizes = member.groupBy("component").agg(F.ceil(F.sum("n_shingles") / group_shingles).alias("blocks"))
    blocks = (near.join(sizes, "component").withColumn("x", F.pmod(F.xxhash64("id"), "blocks"))
              .select(F.col("id").alias("doc_id"), "component", "x", "blocks"))
    texts = source.join(bounded_broadcast(blocks, SMALL_ROWS), "doc_id")
    pairs = texts.withColumn("y", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "doc_id", "text", "component", F.least("x", "y").alias("lo"), F.greatest("x", "y").alias("hi"))
    links = pairs.groupBy("component", "lo", "hi").applyInPandas(_search_groups(words, percent), "a long, b long")
    groups = staged(components(links), "similar-sets")

    ids = rows.select("doc_id", "n_shingles").join(repeats, "doc_id", "left").withColumn(
        "id", F.coalesce("first_id", "doc_id"))
    return ids.join(groups, "id", "left").select("doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id"))


def document_links(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of the whole ``documents`` table: three-word shingles, nine tenths alike."""
    return near_duplicates(read_table(spark, tables, "documents", ["doc_id", "text"]), words=3, percent=90)
