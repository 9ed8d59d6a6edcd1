"""URL filter: host and path rules first, gradient-boosted trees for the rest.

URLs that a rule decides are the labelled examples.  Rules name what is known, so a URL that none names is
an example too, of an allowed one, at half the weight; else a suffix with nothing but blocking rules would be
blocked as a whole.  The trees learn from the shape of the URL: length, depth, share of digits, entropy,
number of parameters, and how often URLs with the same suffix are blocked, counted over one half of the hosts;
the trees are fitted on the other half.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formledger.llm.staging import staged
from formledger.sources.tables import read_table

# Verdict and the host and path it holds for, subdomains included.
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
         ("block", "net/fr/"))
FEATURES = ("url_length", "depth", "digit_share", "entropy", "parameters", "suffix_blocked", "suffix_known")
LABELLED_URLS = 20_000
UNNAMED_WEIGHT = 0.5
LEAST_LEAF = 0.15
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII lower case) and ``path``; both are empty without ``://``."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract("_rest", r"^[^/?#]*", 0)
    return (pages.withColumn("_rest", F.coalesce(rest, F.lit("")))
            .withColumn("path", F.regexp_extract("_rest", r"^[^/?#]*([^?#]*)", 1))
            .withColumn("host", F.translate(host, UPPER, LOWER)).drop("_rest"))


def ruled(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Add ``rule``, the longest fitting rule's text, and ``ruling``, its verdict; else NULL."""
    rule, ruling = F.lit(None).cast("string"), F.lit(None).cast("string")
    for verdict, text in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = text.partition("/")
        fits = F.endswith(F.concat(F.lit("."), "host"), F.lit("." + host)) & F.startswith("path", F.lit(slash + path))
        rule, ruling = F.when(fits, text).otherwise(rule), F.when(fits, verdict).otherwise(ruling)
    return pages.withColumns({"rule": rule, "ruling": ruling})


def _entropy(text: str) -> Column:
    chars = F.split(text, "")
    share = lambda c: F.size(F.filter(chars, lambda d: d == c)) / F.size(chars)
    return F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda acc, c: acc - share(c) * F.log2(share(c)))


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add ``fitted``, true for every second host, and the numbers in ``FEATURES`` to ``urls`` (``url``, ``host``, ``path``, ``ruling``)."""
    url = F.coalesce("url", F.lit(""))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    df = urls.withColumns({
        "url_length": F.length(url), "depth": F.size(F.split("path", "/")) - 1,
        "digit_share": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy("host"), "parameters": F.when(query == "", 0).otherwise(F.size(F.split(query, "&"))),
        "suffix": F.substring_index("host", ".", -2), "fitted": F.xxhash64("host") % 2 == 0})
    # counted over the hosts that the trees are not fitted on, so that no host gives its own verdict away
    known = staged(df.filter("not fitted").groupBy("suffix").agg(
        F.avg(F.coalesce(F.col("ruling") == "block", F.lit(False)).cast("double")).alias("suffix_blocked"),
        F.log1p(F.count("*")).alias("suffix_known")), "suffixes")
    return df.join(known, "suffix", "left").fillna({"suffix_blocked": 0.0, "suffix_known": 0.0})


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, labelled: int = LABELLED_URLS,
               trees: int = 10, depth: int = 3) -> DataFrame:
    """Verdict for each page (``page_id``, ``url``): ``host``, ``path``, ``rule``, ``verdict``, ``blocked_odds``.

    The trees are fitted on at most ``labelled`` URLs that a rule decides and as many that none does,
    of every second host, spread by a hash of the URL.  When those are all of one verdict it holds for
    every URL; without any, URLs are allowed.  NULL URLs, repeated rows and an empty table are allowed.
    """
    df = lexical_features(ruled(url_parts(pages.select("page_id", "url")), rules))
    rows = staged(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df).select(
        "page_id", "url", "host", "path", "rule", "ruling", "fitted", "features"), "urls")
    examples = rows.filter("fitted").select(
        "features", F.coalesce(F.col("ruling") == "block", F.lit(False)).cast("double").alias("label"),
        F.when(F.col("ruling").isNull(), UNNAMED_WEIGHT).otherwise(1.0).alias("weight"),
        F.col("ruling").isNotNull().alias("named"), F.xxhash64("url").alias("h"))
    sample = staged(examples.filter("named").orderBy("h").limit(labelled).union(
        examples.filter("not named").orderBy("h").limit(labelled)).drop("named", "h"), "labelled-urls")
    seen = [r.label for r in sample.select("label").distinct().collect()]
    if len(seen) == 2:
        # leaves of some size: small ones would learn by heart which URLs no rule names
        model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1, weightCol="weight",
                              minWeightFractionPerNode=LEAST_LEAF).fit(sample.repartition(1))
        odds = vector_to_array("probability")[1]
        rows = model.transform(rows)
    else:
        odds = F.lit(next(iter(seen), 0.0))
    rows = rows.withColumn("blocked_odds", odds)
    learned = F.when(F.col("blocked_odds") > 0.5, "block").otherwise("allow")
    return rows.select("page_id", "host", "path", "rule", F.coalesce("ruling", learned).alias("verdict"), "blocked_odds")


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Verdicts for every URL of the ``pages`` table."""
    return judge_urls(read_table(spark, tables, "pages", ["page_id", "url"]))
