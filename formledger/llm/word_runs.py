"""Finding stretches of a text that repeat themselves word by word, and cutting them down to one round.

A run is a stretch of words in which every word equals the one a fixed number of words, its period,
before it.  Laid over itself at the distance of its period, a run agrees with itself over a length that
its period guarantees.  So the positions of all word groups of that length are indexed, and each two
consecutive places of one group in a text are a seed on the diagonal of their distance.  A seed is
extended in both directions as far as the words agree; a table with the furthest word covered on each
diagonal keeps the other seeds of the same run from being extended again.

Periods are taken in bands, each half as wide again as the one before, with its own group length.  A
group is at least twice as long as any period of its band, so consecutive places inside a run lie exactly
one period apart, and the number of seeds grows with the words, not with the square of a word's count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CHUNK_BYTES = 4_000_000
LEAST_ROUNDS = 4
LEAST_WORDS = 6


def _agree(words: np.ndarray, i: int, j: int) -> int:
    """How many words from ``i`` on equal those from ``j`` on; ``i`` is smaller than ``j``."""
    same, size = 0, 64
    while len(right := words[j + same:j + same + size]):
        differ = np.flatnonzero(words[i + same:i + same + len(right)] != right)
        if len(differ):
            return same + int(differ[0])
        same, size = same + len(right), 2 * size
    return same


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """All runs in numbered words, as (start, length, period) in order.

    A run has its smallest period, at least ``LEAST_WORDS`` words and ``LEAST_ROUNDS`` periods, and no
    neighbouring word would continue it.  Several texts can be laid end to end when they have no number in
    common; ``longest`` is the length of the longest one.
    """
    runs, covered, back = [], {}, words[::-1]
    total = len(words)
    # names[i] is equal for two places exactly when the ``span`` words from there on are equal;
    # places whose words occur only once are left out from then on
    names, repeated = words.astype(np.int64), np.bincount(words)[words] > 1
    places, span, low = np.flatnonzero(repeated), 1, 1

    def paired(size: int) -> tuple[np.ndarray, np.ndarray]:
        """The places whose ``size`` words may occur again, and a number for these words."""
        shift = size - span
        ok = places[places + shift < total]
        ok = ok[repeated[ok + shift]]
        return ok, names[ok] * (total + 1) + names[ok + shift]

    while len(places) and LEAST_ROUNDS * low <= longest:
        high = low * 3 // 2
        size = max(LEAST_WORDS - 1, 3 * low)
        while 2 * span <= size:
            at, pairs = paired(2 * span)
            _, number, counts = np.unique(pairs, return_inverse=True, return_counts=True)
            again = counts[number] > 1
            places, span = at[again], 2 * span
            repeated = np.zeros(total, dtype=bool)
            repeated[places] = True
            names[places] = number[again]
        at, group = paired(size)
        order = np.argsort(group, kind="stable")
        at, group = at[order], group[order]
        lag = at[1:] - at[:-1]
        seed = (group[1:] == group[:-1]) & (lag >= low) & (lag <= high)
        at, lag = at[:-1][seed], lag[seed]
        order = np.lexsort((at, lag))
        for start, period in zip(at[order].tolist(), lag[order].tolist(), strict=True):
            if start < covered.get(period, 0):
                continue
            end = start + size + _agree(words, start + size, start + size + period)
            start -= _agree(back, total - start - period, total - start)
            covered[period] = end
            length = end + period - start
            if length >= max(LEAST_WORDS, LEAST_ROUNDS * period):
                runs.append((start, length, period))
        low = high + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse(texts: list[bytes]) -> tuple[list[list[tuple[int, int, int]]], list[str]]:
    """The runs of each UTF-8 text, and its words joined by one space with one round left of each run."""
    split = [text.split() for text in texts]  # splits at ASCII white space only
    parts, starts, at, number = [np.zeros(1, dtype=np.int64)], [], 1, 1
    for words in split:
        seen: dict[bytes, int] = {}
        ids = [seen.setdefault(w, len(seen)) for w in words]
        ids.append(len(seen))  # a number of its own ends each text
        parts.append(np.array(ids, dtype=np.int64) + number)
        starts.append(at)
        at, number = at + len(ids), number + len(seen) + 1
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    found = find_runs(np.concatenate(parts), max(map(len, split), default=0))
    owners = np.searchsorted(starts, [s for s, _, _ in found], "right") - 1
    for k, (start, length, period) in zip(owners.tolist(), found, strict=True):
        runs[k].append((start - starts[k], length, period))
    for k, mine in enumerate(runs):
        if mine:
            kept = np.ones(len(split[k]), dtype=bool)
            for start, length, period in mine:
                kept[start + period:start + length] = False
            split[k] = [split[k][i] for i in np.flatnonzero(kept)]
    return runs, [b" ".join(words).decode() for words in split]


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of each whole text of ``docs`` (``doc_id``, ``text``).

    Words are runs of anything but ASCII white space, numbered from 0.  Returns a row per input row:
    ``doc_id``, ``runs``, an array of ``start``, ``length`` and ``period`` in order, and ``collapsed``, the
    words joined by one space without those that lie in a run after its first ``period`` words.  NULL and
    empty texts have no runs and collapse to ''.  Repeated rows are alike; an empty table gives no rows.
    A task holds a few megabytes of texts at a time, or one longer text.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            low, size = 0, 0
            for high, text in enumerate(texts, 1):
                size += len(text or b"")
                if size < CHUNK_BYTES and high < len(texts):
                    continue
                runs, collapsed = collapse([t or b"" for t in texts[low:high]])
                rows = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in mine] for mine in runs]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), pa.array(rows, kind),
                                                  pa.array(collapsed, pa.string())], names=["doc_id", "runs", "collapsed"])
                low, size = high, 0

    id_type = dict(docs.select("doc_id").dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
