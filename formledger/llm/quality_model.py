"""Quality classifier: random-indexing word vectors, pooled per document, and a small network.

Every word has a fixed sparse random vector.  A word's meaning vector is the sum of the random
vectors of its neighbours over all texts; a document is the mean over its words.  A
two-layer network turns that into a probability, and a temperature fitted on rows it has not
seen makes the probabilities honest.  Words too rare for a vector of their own making take the one of their
shape (capitals, digits, signs) and add their random vector, which follows from the word itself.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formledger.llm.shingles import ODD, mixed
from formledger.llm.staging import staged
from formledger.sources.tables import read_table

DIMENSIONS = 48
NEIGHBOURS = 2
LABELLED_DOCS = 6_000
VOCABULARY = 20_000
LEAST_DOCS = 5
CHUNK_WORDS = 500_000
FOLDS = 5
WORD = re.compile(r"\w+|[^\w\s]+")
OWN_SHARE = 0.5


def shape(word: str) -> str:
    """What a rare word stands for."""
    if word.isalpha():
        return "<capitals>" if word.isupper() and len(word) > 1 else "<word>"
    return "<number>" if word.isdigit() else "<mixed>" if word[0].isalnum() else f"<sign{min(len(word), 4)}>"


def index_entries(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The random vectors of ``words``: the places of their four entries, and these entries, plus or minus one."""
    codes = np.fromiter((zlib.crc32(w.encode()) for w in words), np.uint64, len(words))
    draws = mixed(codes[:, None] + np.arange(1, 5, dtype=np.uint64) * ODD)
    return ((draws >> np.uint64(1)) % np.uint64(DIMENSIONS)).astype(np.int64), 1.0 - 2.0 * (draws & np.uint64(1))


@dataclass
class QualityModel:
    """Word vectors, network weights and temperature; ``score`` gives the probability of label 1."""

    rows: dict[str, int]
    vectors: np.ndarray
    layers: tuple[np.ndarray, ...] = ()
    temperature: float = 1.0

    def pooled(self, texts: Iterable[str | None]) -> np.ndarray:
        """A row per text: its mean word vector, and the share of its words that repeat the one before."""
        rows, rare, owners, times = [], [], [], []
        for k, text in enumerate(texts):
            words = WORD.findall(text or "")
            counts, known, get = Counter(words), [], self.rows.get
            for word, n in counts.items():
                row = get(word)
                if row is None:
                    row = get(shape(word), 0)
                    rare.append(word)
                    owners.append(k)
                    times.append(n / len(words))
                known.append(row)
            again = sum(a == b for a, b in zip(words, words[1:]))
            mean = np.fromiter(counts.values(), np.float32, len(counts)) @ self.vectors[known] if words else 0
            rows.append(np.append(mean / max(len(words), 1) + np.zeros(DIMENSIONS), again / max(len(words), 1)))
        out = np.stack(rows)
        places, signs = index_entries(rare)
        np.add.at(out, (np.array(owners, dtype=np.int64)[:, None], places), signs * np.array(times)[:, None] * OWN_SHARE)
        return out

    def logits(self, x: np.ndarray) -> np.ndarray:
        centre, spread, w1, b1, w2, b2 = self.layers
        return np.tanh((x - centre) / spread @ w1 + b1) @ w2 + b2

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def train_network(x: np.ndarray, y: np.ndarray, hidden: int = 24, rounds: int = 400) -> tuple[np.ndarray, ...]:
    """Two layers fitted to labels ``y`` by Adam on the log loss, with a little weight decay."""
    rng = np.random.default_rng(7)
    centre, spread = x.mean(0), x.std(0) + 1e-6
    z = (x - centre) / spread
    weights = [rng.normal(0, z.shape[1] ** -0.5, (z.shape[1], hidden)), np.zeros(hidden),
               rng.normal(0, hidden ** -0.5, hidden), np.zeros(())]
    m, v = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for t in range(1, rounds + 1):
        h = np.tanh(z @ weights[0] + weights[1])
        error = (1 / (1 + np.exp(-(h @ weights[2] + weights[3]))) - y) / len(y)
        back = np.outer(error, weights[2]) * (1 - h * h)
        for k, g in enumerate([z.T @ back + 1e-4 * weights[0], back.sum(0), h.T @ error + 1e-4 * weights[2], error.sum()]):
            m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g * g
            weights[k] = weights[k] - 0.02 * (m[k] / (1 - 0.9 ** t)) / (np.sqrt(v[k] / (1 - 0.999 ** t)) + 1e-8)
    return centre, spread, *weights


def word_vectors(texts: DataFrame, vocabulary: int = VOCABULARY) -> QualityModel:
    """Learn vectors for the words of ``texts`` that at least ``LEAST_DOCS`` documents hold.

    At most ``vocabulary`` words get one, the most common ones; others are made from their shape and themselves.
    """
    spark = texts.sparkSession
    pattern = F.lit(r"(?U)\w+|[^\w\s]+")
    counts = staged(texts.select(F.explode(F.array_distinct(F.regexp_extract_all("text", pattern, F.lit(0)))).alias("word"))
                    .groupBy("word").count().filter(F.col("count") >= LEAST_DOCS)
                    .withColumn("level", F.floor(8 * F.log2("count")).cast("int")), "word-counts")
    # words of about the same count enter together, so no task has to send its own most common ones
    room, least = vocabulary, 1 << 20
    for level in counts.groupBy("level").count().orderBy(F.desc("level")).collect():
        room -= level["count"]
        if room < 0:
            break
        least = level.level
    counts = counts.filter(F.col("level") >= least)
    shapes = ["<word>", "<capitals>", "<number>", "<mixed>", "<sign1>", "<sign2>", "<sign3>", "<sign4>"]
    names = shapes + sorted(r.word for r in counts.select("word").collect())
    rows = {w: k for k, w in enumerate(names)}
    shared = spark.sparkContext.broadcast(rows)  # bounded by ``vocabulary``

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get, size = shared.value.get, len(shared.value)
        places, signs = index_entries(list(shared.value))
        total = np.zeros(size * DIMENSIONS)

        def add(words: list[int]) -> None:
            ids = np.array(words, dtype=np.int64)
            for step in range(1, NEIGHBOURS + 1):
                near = (ids[:-step] >= 0) & (ids[step:] >= 0)
                a, b = ids[:-step][near], ids[step:][near]
                for word, other in ((a, b), (b, a)):
                    at = word[:, None] * DIMENSIONS + places[other]
                    total[:] += np.bincount(at.ravel(), signs[other].ravel(), len(total))

        words: list[int] = []
        for batch in batches:
            for text in batch["text"]:
                for word in WORD.findall(text):
                    row = get(word)
                    words.append(get(shape(word)) if row is None else row)
                words += [-1] * NEIGHBOURS  # texts are no neighbours
                if len(words) > CHUNK_WORDS:
                    add(words)
                    words = []
        add(words)
        yield pd.DataFrame({"row": range(size), "vector": list(total.reshape(size, DIMENSIONS))})

    parts = texts.select("text").mapInPandas(sums, "row int, vector array<double>")
    summed = parts.groupBy("row").agg(F.array(*[F.sum(F.get("vector", F.lit(d))) for d in range(DIMENSIONS)]).alias("v"))
    vectors = np.zeros((len(names), DIMENSIONS))
    for r in summed.collect():
        vectors[r.row] = r.v
    # the word's own vector keeps words with like neighbours apart
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors /= np.maximum(length, 1e-9)
    places, signs = index_entries(names)
    np.add.at(vectors, (np.arange(len(names))[:, None], places), signs * OWN_SHARE)
    return QualityModel(rows, vectors.astype(np.float32))


def train_quality(labelled: DataFrame, texts: DataFrame, most_docs: int = LABELLED_DOCS) -> QualityModel:
    """Fit a model on at most ``most_docs`` rows of ``labelled`` (``doc_id``, ``text``, ``label``).

    Words are counted and get their vectors over all of ``texts`` (``text``).  Labelled rows are spread by a
    hash of the id; a fifth of them only set the temperature.  With fewer than two labels every score is that
    label's, or one half without any.
    """
    ids = labelled.select("doc_id").filter("doc_id is not null").orderBy(F.xxhash64("doc_id")).limit(most_docs)
    sample = staged(labelled.filter("label is not null").join(F.broadcast(ids), "doc_id", "left_semi").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), "label"), "labelled-texts")
    model = word_vectors(texts.filter("text is not null"))
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            batch["x"] = list(shared.value.pooled(batch.pop("text")))
            yield batch

    rows = sample.mapInPandas(pool, "doc_id long, label int, x array<double>").toPandas().sort_values("doc_id")
    y = rows["label"].to_numpy(float)
    if len(set(y)) < 2:
        flat = np.zeros(DIMENSIONS + 1)
        bias = np.array((2 * y[0] - 1) * 9 if len(y) else 0.0)
        model.layers = (flat, flat + 1, np.zeros((DIMENSIONS + 1, 1)), np.zeros(1), np.zeros(1), bias)
        return model
    x, aside = np.stack(rows["x"]), np.arange(len(y)) % 5 == 0
    model.layers = train_network(x[~aside], y[~aside])
    logits = model.logits(x[aside])
    losses = {t: np.logaddexp(0, -(2 * y[aside] - 1) * logits / t).mean() for t in np.geomspace(0.5, 8, 30)}
    model.temperature = float(min(losses, key=losses.get))
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score each whole text: ``doc_id`` and ``score``, the probability of label 1.

    NULL and empty texts are scored as a text without words, very long ones whole.  Repeated rows get the same
    score; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the vocabulary

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            batch["score"] = shared.value.score(shared.value.pooled(batch.pop("text")))
            yield batch

    kept = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(run, "doc_id string, score double")
    return kept.withColumn("doc_id", F.col("doc_id").cast(dict(docs.dtypes)["doc_id"]))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table; one fold in five is held out of training."""
    docs = read_table(spark, tables, "documents", ["doc_id", "text"])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False))
    labels = read_table(spark, tables, "labels", ["doc_id", "quality"]).filter(~held_out)
    model = train_quality(docs.join(labels.withColumnRenamed("quality", "label"), "doc_id"), docs)
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                             (F.col("score") >= 0.3).cast("int").alias("predicted"))
