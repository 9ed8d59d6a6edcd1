"""Mixing documents to target weights per domain, with soft membership.

A classifier trained on a labelled table gives each document a probability for every domain.
Projected gradient descent then finds a rate for each document, such that the expected tokens per
domain match the targets.  A step needs only the gap per domain, scaled by how far the documents can move it,
so the rates are never stored between steps: each pass recomputes them from the steps so far.
"""

from __future__ import annotations

import math
import warnings

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formledger.llm.staging import staged
from formledger.sources.tables import read_table

TARGETS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
LABELLED_DOCS = 5_000
HASHED_WORDS = 1 << 14
TOLERANCE = 1e-4
PATIENCE = 8


def _words(docs: DataFrame, *columns: str) -> DataFrame:
    text = F.trim(F.coalesce("text", F.lit("")))
    return docs.select("doc_id", *columns, F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.split(text, r"\s+")).alias("words"))


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str],
                      most_rows: int = LABELLED_DOCS) -> DataFrame:
    """Probability of each of ``domains`` for each document: ``doc_id``, ``tokens``, ``p`` (array).

    ``labelled`` holds ``doc_id``, ``text`` and ``domain``; at most ``most_rows`` of its rows,
    spread by a hash of the id, train a naive Bayes model of hashed words.  Without two labelled
    domains, every domain is equally likely.
    """
    known = labelled.filter(F.col("domain").isin(domains) & F.col("text").isNotNull())
    ids = known.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(most_rows)
    sample = staged(_words(known.join(F.broadcast(ids), "doc_id", "left_semi"), "domain"), "labelled-docs")
    seen = [r.domain for r in sample.select("domain").distinct().collect()]
    rows = _words(docs)
    if len(seen) < 2:
        even = F.array(*[F.lit(1.0 / len(domains))] * len(domains))
        return staged(rows.select("doc_id", F.size("words").alias("tokens"), even.alias("p")), "posteriors")
    model = Pipeline(stages=[
        StringIndexer(inputCol="domain", outputCol="label", stringOrderType="alphabetAsc"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=HASHED_WORDS), NaiveBayes()]).fit(sample)
    order = model.stages[0].labels
    scored = model.stages[2].transform(model.stages[1].transform(rows)).withColumn("q", vector_to_array("probability"))
    p = F.array(*[F.get("q", F.lit(order.index(d))) if d in order else F.lit(0.0) for d in domains])
    return staged(scored.select("doc_id", F.size("words").alias("tokens"), p.alias("p")), "posteriors")


def _rate(steps: list[list[float]], start: float, most: float) -> Column:
    """The rate after all ``steps``: each moves against the gap and projects back into [0, most]."""
    if not steps:
        return F.lit(start)
    table = F.from_json(F.lit(str(steps)), "array<array<double>>")

    def move(rate: Column, step: Column) -> Column:
        pull = sum((F.get("p", F.lit(d)) * F.get(step, F.lit(d)) for d in range(len(steps[0]))), F.lit(0.0))
        return F.least(F.lit(most), F.greatest(F.lit(0.0), rate - pull))

    return F.aggregate(table, F.lit(start), move)


def fit_rates(posteriors: DataFrame, targets: list[float], most_rate: float = 1.0) -> DataFrame:
    """Add ``rate``, the expected number of times each document is used, between 0 and ``most_rate``.

    Minimises the squared gap between the expected tokens per domain and ``targets``, shares of all
    tokens, or of as many as the scarcest domain allows under ``most_rate``.  Domains without any
    tokens leave their share to the others.  Each pass sums one row per domain and pair of domains.  Passes go
    on until the targets are met; when no rates can meet them, the closest mix stays, with a warning.
    """
    size = len(targets)

    def sums(rate: Column) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected tokens per domain, and how far a step moves them, over all and over the free documents."""
        p = [F.get("p", F.lit(d)) for d in range(size)]
        rows = posteriors.select("tokens", *[x.alias(f"p{d}") for d, x in enumerate(p)], rate.alias("rate"))
        free = ((F.col("rate") > 0) & (F.col("rate") < most_rate)).cast("int")
        pairs = [F.col("tokens") * F.col(f"p{i}") * F.col(f"p{j}") for i in range(size) for j in range(size)]
        found = rows.agg(*[F.sum(x) for x in [*(F.col("rate") * F.col("tokens") * F.col(f"p{d}") for d in range(size)),
                                              *pairs, *(x * free for x in pairs)]]).first()
        values = np.array([float(x or 0.0) for x in found])
        return values[:size], *values[size:].reshape(2, size, size)

    have = sums(F.lit(1.0))[0].tolist()
    present = sum(t for h, t in zip(have, targets, strict=True) if h)
    targets = [t / present if h and present else 0.0 for h, t in zip(have, targets, strict=True)]
    total = min((most_rate * h / t for h, t in zip(have, targets, strict=True) if t), default=0.0)
    total = min(total, sum(have))
    start, steps = (min(most_rate, total / sum(have)) if total else 1.0), []
    best, stale = math.inf, 0
    while total:
        now, everyone, free = sums(_rate(steps, start, most_rate))
        gaps = now - np.array(targets) * total
        worst = float(np.abs(gaps).max()) / total
        if worst <= TOLERANCE:
            break
        best, stale = (worst, 0) if worst < 0.9 * best else (best, stale + 1)
        if stale == PATIENCE:
            warnings.warn(f"no rates meet the targets: {worst:.2%} of the tokens are in other domains", stacklevel=2)
            break
        # a step over the free documents can overshoot when others become free, one over all never does
        steps.append((np.linalg.pinv(everyone if stale else free, rcond=1e-9) @ gaps).tolist())
    return posteriors.withColumn("rate", _rate(steps, start, most_rate))


def copies(rate: Column, *key: str) -> Column:
    """``rate`` rounded up or down by a hash of ``key``, so that repeated runs agree."""
    draw = F.pmod(F.xxhash64(F.lit("mix"), *key), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], most_rate: float = 1.0) -> DataFrame:
    """How often to use each document so that token shares per domain match ``targets``.

    Returns ``doc_id``, ``n_tokens``, ``posteriors`` (in the order of ``targets``), ``rate`` and
    ``copies``: the rate rounded up or down by a hash of the id, so that repeated runs agree.
    Without a bound (``most_rate`` infinite) the mix has as many tokens as ``docs``, and documents
    of scarce domains are used several times.
    Empty and NULL texts have no tokens; repeated rows get the same answer; an empty table gives
    no rows.
    """
    weight = sum(targets.values())
    posteriors = domain_posteriors(docs, labelled, list(targets))
    rated = fit_rates(posteriors, [w / weight for w in targets.values()], most_rate)
    return rated.select("doc_id", F.col("tokens").cast("long").alias("n_tokens"), F.col("p").alias("posteriors"), "rate",
                        copies(F.col("rate"), "doc_id").alias("copies"))


def language_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Rates that bring the ``documents`` table to the target token share of each language."""
    docs = read_table(spark, tables, "documents", ["doc_id", "text", "lang"])
    return mix(docs, docs.withColumnRenamed("lang", "domain"), TARGETS, math.inf)
