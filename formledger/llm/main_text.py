"""Main text of web pages: the contiguous stretch of a page that scores best.

A page is read as a row of words and tags.  A word scores plus one, or nothing in a part of the
page that is furniture.  A tag costs as much as several times the words that mostly follow it outside
the article of labelled pages, so a block like those is worth less than its own tags; tags that such pages
have inside their article cost next to nothing.  One linear scan finds the stretch with the highest total,
and the blocks of text in it are the main text.  Pages that mark their article themselves are the labelled ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formledger.sources.tables import read_table

LABELLED_PAGES = 500
BLOCK_SHARE = 0.95
TIMES_BLOCK = 3.0
UNKNOWN_COST = 1.0
LEAST_COST = 0.01

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|iframe|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[a-z/!?][^>]*(?:>|\Z)|([^<]+|<)", re.S | re.I)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements that never hold the article, and words in class, id or role that say the same.
FURNITURE = {"nav", "footer", "aside", "form", "head", "button", "select", "dialog", "menu"}
FURNITURE_WORD = re.compile(
    r"ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|comments?|respond|notices?|cookies?|consent|newsletter|subscribe|"
    r"popup|modal|menu|nav\w*|breadcrumbs?|footer|copyright|share|social|related|widget")
# Before such a word, these say that the element is something else: "no-sidebar", "content-with-menu".
NOT_ITSELF = {"no", "not", "has", "with", "without", "hide", "is"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "td", "th", "time", "u",
          "var", "wbr"}
SPACING = {"br", "td", "th", "img"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
ARTICLE = {"article", "main"}


def marked_as_furniture(attributes: str) -> bool:
    """Whether a whole name in the class, id or role of an element says that it is no part of the article."""
    for names in MARKS.findall(attributes):
        for name in "".join(names).lower().split():
            words = re.split("[-_]+", name)
            if any(FURNITURE_WORD.fullmatch(w) and before not in NOT_ITSELF for before, w in zip(["", *words], words)):
                return True
    return False


def page_tokens(html: str) -> Iterator[tuple[str, str, bool, bool]]:
    """The page as (tag name or '', text, in furniture, in article), in page order."""
    open_tags: list[tuple[str, bool, bool]] = [("", False, False)]
    n_open: Counter[str] = Counter()

    def close(at: int) -> None:
        n_open.subtract(name for name, _, _ in open_tags[at:])
        del open_tags[at:]

    for match in TOKEN.finditer(html):
        closing, name, attributes, text = match.group(2, 3, 4, 5)
        _, furniture, article = open_tags[-1]
        if text is not None:
            yield "", text, furniture, article
        elif name:
            name = name.lower()
            if closing:
                if n_open[name] > 0:
                    close(next(k for k in range(len(open_tags) - 1, 0, -1) if open_tags[k][0] == name))
            elif name not in VOID:
                if name not in INLINE and n_open["p"] > 0:  # a block ends the paragraph it stands in
                    at = len(open_tags) - 1
                    while open_tags[at][0] in INLINE:
                        at -= 1
                    if open_tags[at][0] == "p":
                        close(at)
                        _, furniture, article = open_tags[-1]
                furniture = (furniture or name in FURNITURE or (name == "header" and not article)
                             or (bool(attributes) and name not in ("html", "body") and marked_as_furniture(attributes)))
                article = article or (name in ARTICLE and not furniture)
                open_tags.append((name, furniture, article))
                n_open[name] += 1
            yield name, "", furniture, article


def words_after_tags(html: str) -> Iterator[tuple[str, bool, int]]:
    """Each tag of a page, whether it is inside the article, and the words between it and the next tag."""
    tag, words = None, 0
    for name, text, _, article in page_tokens(html):
        if name:
            if tag:
                yield *tag, words
            tag, words = (name, article), 0
        else:
            words += len(text.split())
    if tag:
        yield *tag, words


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous stretch with the highest sum; empty when no score is above 0."""
    best, total, start, found = 0.0, 0.0, 0, (0, 0)
    for k, score in enumerate(scores):
        total += score
        if total <= 0:
            total, start = 0.0, k + 1
        elif total > best:
            best, found = total, (start, k + 1)
    return found


def main_text(html: str | None, costs: dict[str, float]) -> str:
    """The best-scoring stretch of ``html`` as blocks joined by empty lines."""
    tokens = list(page_tokens(html or ""))
    start, end = best_stretch([
        (0 if furniture else len(text.split())) if not name else
        -(LEAST_COST if article else costs.get(name, LEAST_COST if name in INLINE else UNKNOWN_COST))
        for name, text, furniture, article in tokens])
    blocks: list[list[str]] = [[]]
    for name, text, furniture, _ in tokens[start:end]:
        if name in SPACING:
            blocks[-1].append(" ")
        elif name and name not in INLINE:
            blocks.append([])
        elif text and not furniture:
            blocks[-1].append(unescape(text))
    return "\n\n".join(filter(None, (" ".join("".join(b).split()) for b in blocks)))


def train_costs(pages: DataFrame, most_pages: int = LABELLED_PAGES) -> dict[str, float]:
    """Learn tag costs from at most ``most_pages`` pages that mark their article, spread by a hash.

    A tag costs ``TIMES_BLOCK`` times the words that follow it in a long block outside the article, less the
    share of its uses inside.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([row for html in batch["html"] for row in words_after_tags(html)],
                               columns=["name", "inside", "words"])

    marked = pages.filter(F.col("page_id").isNotNull() & F.lower("html").rlike("<(article|main)[ >]"))
    ids = marked.select("page_id").orderBy(F.xxhash64("page_id")).limit(most_pages)
    labelled = marked.join(F.broadcast(ids), "page_id", "left_semi").select("html")
    outside = F.when(~F.col("inside"), F.col("words"))
    rows = labelled.mapInPandas(count, "name string, inside boolean, words long").groupBy("name").agg(
        F.percentile_approx(outside, BLOCK_SHARE).alias("block"), F.avg((~F.col("inside")).cast("double")).alias("share"))
    return {r.name: max(LEAST_COST, TIMES_BLOCK * (r.block or 0) * r.share) for r in rows.collect()}


def extract_pages(pages: DataFrame, costs: dict[str, float]) -> DataFrame:
    """Main text of each page (``page_id``, ``url``, ``html``): adds ``text`` and ``n_chars``.

    NULL and empty pages, and pages without any words outside their furniture, give ''.
    Repeated rows are alike; an empty table gives no rows.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["text"] = [main_text(html, costs) for html in batch.pop("html")]
            batch["n_chars"] = batch["text"].str.len().astype("int64")
            yield batch

    kinds = dict(pages.select("page_id", "url").dtypes)
    return pages.select(F.col("page_id").cast("string").alias("page_id"), "url", "html").mapInPandas(
        run, "page_id string, url string, text string, n_chars long").withColumn(
        "page_id", F.col("page_id").cast(kinds["page_id"]))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every row of the ``pages`` table."""
    pages = read_table(spark, tables, "pages", ["page_id", "url", "html"])
    return extract_pages(pages, train_costs(pages))
