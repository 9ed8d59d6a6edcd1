"""Finding secrets in text: known forms by pattern, random-looking strings by character models.

Two first-order Markov models over characters are trained from labelled samples, one on random
strings and one on ordinary ones: identifiers and paths made of words, numbers, dates, ids and rulers.  A long run of key characters is reported when
its log-likelihood ratio says random.  Everything runs as Spark expressions.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formledger.sources.tables import read_table

# Kind, pattern, capture group that must be long enough, and its least length.
FORMS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
RANDOM = "random"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
SAMPLE_DOCS = 2_000
SAMPLE_STRINGS = 20_000
LEAST_RATIO = 2.7  # a character, on the average
PRIOR = 10.0
KIND_PAIRS = 1_000_000


def spans_of(text: str, pattern: str, kind: str) -> Column:
    """Leftmost non-overlapping matches with their places in code points, end exclusive."""
    shape = "struct<start:bigint,rank:int,end:bigint,kind:string,found:string>"
    found = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{shape}>").alias("spans"))
    rank = F.lit([f[0] for f in FORMS].index(kind) if kind != RANDOM else len(FORMS))

    def step(acc: Column, part: Column) -> Column:
        begin = acc["at"] + F.length(part["gap"])
        end = begin + F.length(F.coalesce(part["hit"], F.lit("")))
        span = F.struct(begin.alias("start"), rank.alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        part["hit"].alias("found")).cast(shape)
        return F.struct(end.alias("at"), F.when(part["hit"].isNull(), acc["spans"])
                        .otherwise(F.concat(acc["spans"], F.array(span))).alias("spans"))

    return F.when(F.rlike(text, F.lit(pattern)), F.aggregate(found, start, step, lambda acc: acc["spans"])).otherwise(
        F.array().cast(f"array<{shape}>"))


def random_samples(spark: SparkSession, count: int = SAMPLE_STRINGS) -> DataFrame:
    """Labelled random strings: digests written in base 64."""
    return spark.range(count).select(F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256))).alias("sample"),
                                     F.lit("random").alias("kind"), F.lit(1).alias("is_random"))


def ordinary_samples(docs: DataFrame, most_docs: int = SAMPLE_DOCS, count: int = SAMPLE_STRINGS) -> DataFrame:
    """Labelled ordinary strings of several kinds.

    Words of at most ``most_docs`` documents are joined as identifiers and paths; ``count`` each of numbers,
    dates, ids of grouped hexadecimal digits, and rulers follow from a rule.
    """
    ids = docs.select("doc_id").filter("doc_id is not null").orderBy(F.xxhash64("doc_id")).limit(most_docs)
    words = F.regexp_extract_all(F.col("text"), F.lit("[A-Za-z]{2,30}"), F.lit(0))
    few = docs.join(F.broadcast(ids), "doc_id", "left_semi").select(words.alias("w"))
    digest = F.sha2(F.concat(F.lit("ordinary"), F.col("id").cast("string")), 256)
    day = F.date_add(F.lit("1990-01-01").cast("date"), (F.col("id") % 15_000).cast("int"))

    def kinds(**samples: Column) -> Column:
        return F.inline(F.array(*[F.struct(v.alias("sample"), F.lit(k).alias("kind"), F.lit(0).alias("is_random"))
                                  for k, v in samples.items()]))

    joined = few.select(kinds(snake=F.array_join("w", "_"), kebab=F.array_join("w", "-"), path=F.array_join("w", "/"),
                              camel=F.array_join(F.transform("w", F.initcap), "")))
    ruled = docs.sparkSession.range(count).select(kinds(
        number=F.regexp_replace(digest, "[a-f]", ""),
        date=F.concat(F.date_format(day, "yyyy-MM-dd/"), F.date_format(day, "yyyy/MM/dd/")),
        grouped=F.regexp_replace(F.substring(digest, 1, 32), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"),
        ruler=F.repeat(F.substring(F.lit("=-_+/"), (F.col("id") % 5 + 1).cast("int"), F.lit(1)), F.lit(40))))
    return joined.union(ruled)


def train_ratio(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of character pairs from ``samples`` (``sample``, ``kind``, ``is_random``).

    The entry for characters ``a``, ``b`` is at ``place(a) * size + place(b)``, where a character's
    place is its position in ``ALPHABET`` from 1, or 0 for any other.  At most one row per pair
    and kind reaches the driver; every kind of a label weighs the same, however many samples it has.  Rare pairs lean on how common their second character is.
    """
    size = len(ALPHABET) + 1
    chars = F.transform(F.split("sample", ""), lambda c: F.when(c == "", 0).otherwise(F.instr(F.lit(ALPHABET), c)))
    pairs = (samples.select("kind", "is_random", chars.alias("c")).select("kind", "is_random", F.explode(F.arrays_zip(
        F.slice("c", 1, F.greatest(F.size("c") - 1, F.lit(0))).alias("a"),
        F.slice("c", 2, F.greatest(F.size("c") - 1, F.lit(0))).alias("b"))).alias("p"))
        .groupBy("kind", "is_random", "p.a", "p.b").count().collect())
    counts = [[0.0] * (size * size) for _ in range(2)]
    totals: Counter[str] = Counter()
    for row in pairs:
        totals[row.kind] += row["count"]
    for row in pairs:
        counts[row.is_random][row.a * size + row.b] += KIND_PAIRS * row["count"] / totals[row.kind]
    logs = []
    for table in counts:
        single = [sum(table[b::size]) + 1 for b in range(size)]
        after = [sum(table[a * size:(a + 1) * size]) for a in range(size)]
        logs.append([math.log((n + PRIOR * single[k % size] / sum(single)) / (after[k // size] + PRIOR))
                     for k, n in enumerate(table)])
    return [r - o for o, r in zip(*logs, strict=True)]


def ratio(text: Column, weights: list[float]) -> Column:
    """Log-likelihood ratio of the characters of ``text``: above 0 the random model fits better."""
    size = len(ALPHABET) + 1
    table = F.split(F.lit(",".join(f"{w:.5f}" for w in weights)), ",").cast("array<double>")
    zero = F.struct(F.lit(0.0).alias("sum"), F.lit(-1).alias("last"))

    def step(acc: Column, char: Column) -> Column:
        place = F.instr(F.lit(ALPHABET), char)
        more = F.when(acc["last"] < 0, 0.0).otherwise(F.get(table, acc["last"] * size + place))
        return F.struct((acc["sum"] + more).alias("sum"), place.alias("last"))

    return F.aggregate(F.split(text, ""), zero, step, lambda acc: acc["sum"])


def _long_enough(form: tuple[str, str, int, int]) -> Callable[[Column], Column]:
    _, pattern, group, least = form
    return lambda span: F.length(F.regexp_extract(span["found"], pattern, group)) >= least


def _of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def find_secrets(docs: DataFrame, weights: list[float], least_ratio: float = LEAST_RATIO) -> DataFrame:
    """All secrets of each whole text as sorted spans: ``doc_id`` and ``found``, an array.

    Random-looking strings, whose ratio is at least ``least_ratio`` a character, are added where they touch no span
    of a known form.  NULL and empty
    texts have none; repeated rows are judged alone; an empty table gives no rows.
    """
    df = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for form in FORMS:
        df = df.withColumn(form[0], F.filter(spans_of("text", form[1], form[0]), _long_enough(form)))
    df = df.withColumn("known", F.concat(*[form[0] for form in FORMS])).withColumn(
        "runs", spans_of("text", CANDIDATE, RANDOM))
    apart = F.filter("runs", lambda r: ~F.exists("known", lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"]))
                     & (ratio(r["found"], weights) >= least_ratio * F.length(r["found"])))
    return df.select("doc_id", F.array_sort(F.concat("known", apart)).alias("found"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of the whole ``documents`` table, as counts, spans and a digest of the known forms."""
    docs = read_table(spark, tables, "documents", ["doc_id", "text"])
    weights = train_ratio(random_samples(spark).union(ordinary_samples(docs)))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("found", lambda s: s["kind"] != RANDOM)
    counts = [F.size(F.filter("found", _of_kind(form[0]))).cast("long").alias(f"n_{form[0]}")
              for form in FORMS]
    return find_secrets(docs, weights).select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"),
                                              written(F.col("found")).alias("spans"))
