"""Repeated runs, ranked search and vector search against plain versions on small rows."""

import math
import random
import re
from collections import Counter

import pytest

from formledger.llm.lexical_search import benchmark_matches, rank_documents
from formledger.llm.vector_search import top_vectors, whole_numbers
from formledger.llm.word_runs import collapse, repeated_runs


def plain_runs(words):
    """Every run, found by comparing the text with itself at each distance."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            part = words[start:start + length]
            smaller = any(part[q:] == part[:length - q] for q in range(1, period))
            if i > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            i += i == start
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(rng, most):
    words, letters = [], rng.choice(["ab", "abc", "abcdefghijklmnop"])
    while len(words) < most:
        unit = [rng.choice(letters) for _ in range(rng.randint(1, 25))]
        words += unit * rng.choice([1, 1, 2, 4, 5, 7]) + unit[:rng.randint(0, len(unit)) * rng.randint(0, 1)]
    return words


def test_runs_match_a_plain_search():
    rng = random.Random(1)
    for _ in range(60):
        texts = [made_up_words(rng, rng.randint(0, 160)) for _ in range(rng.randint(1, 8))]
        runs, collapsed = collapse([" ".join(t).encode() for t in texts])
        for words, mine, text in zip(texts, runs, collapsed, strict=True):
            assert mine == plain_runs(words)
            gone = {i for start, length, period in mine for i in range(start + period, start + length)}
            assert text == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_of_odd_rows(spark):
    long_text = " ".join(f"w{i % 700}" for i in range(7000))
    rows = [("a", None, 1), ("b", "", 2), (None, " \t\n", 3), ("c", "x " * 6, 4), ("c", "x " * 6, 4), ("d", "Ja ja " * 5, 5),
            ("e", "n o " * 5, 6), ("f", long_text, 7)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, runs int")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in repeated_runs(docs).collect()]
    assert got == [("a", [], ""), ("b", [], ""), (None, [], ""), ("c", [(0, 6, 1)], "x"), ("c", [(0, 6, 1)], "x"),
                   ("d", [(0, 10, 2)], "Ja ja"), ("e", [], "n o n o n o n o n o"),
                   ("f", [(0, 7000, 700)], " ".join(f"w{i}" for i in range(700)))]
    assert repeated_runs(docs.limit(0)).count() == 0


def plain_ranking(docs, items, most=10):
    def terms(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs = sum(bool(c) for _, c in counts)
    n_terms = sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    ranked = []
    for item in dict.fromkeys(i for i, _ in items):
        wanted = {t for i, text in items if i == item for t in terms(text)}
        scores = []
        for doc_id, c in counts:
            m = 10 + 90 * c.total() * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in wanted if t in c)
            scores += [(-score, doc_id)] if score and doc_id is not None else []
        ranked += [(item, k, doc_id, -s) for k, (s, doc_id) in enumerate(sorted(scores)[:most], 1)]
    return sorted(ranked, key=repr)


@pytest.mark.parametrize("block_bytes", [4_000_000, 40])
def test_ranking_matches_a_plain_one(spark, block_bytes):
    # made-up texts with ties, repeated rows and missing values
    texts = ["red fox", "Red FOX fox", "red-fox", None, "", "!!", "grün fox", "red " * 500, "a b c d e f g", "fox", "fox"]
    docs = [*enumerate(texts), (9, "fox"), (None, "red fox fox")]
    items = [(1, "fox red"), (2, "GRÜN"), (2, "grün a b"), (3, None), (4, "nothing here"), (None, "fox fox")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int")
    wanted = spark.createDataFrame(items, "item_id int, text string")
    got = rank_documents(frame, wanted, 3, block_bytes)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == plain_ranking(docs, items, 3)
    assert rank_documents(frame.limit(0), wanted).count() == rank_documents(frame, wanted.limit(0)).count() == 0


def test_ranking_of_a_whole_table(spark, sf001):
    docs, items = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    want = plain_ranking([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert sorted((tuple(r) for r in benchmark_matches(spark, sf001).collect()), key=repr) == want


@pytest.mark.parametrize("size,scale", [(9, 4), (700, 60), (700, 2**27)])
def test_nearest_vectors_match_a_plain_search(spark, size, scale):
    rng = random.Random(size)
    rows = [(i, [rng.randint(-4, 4) * scale for _ in range(6)]) for i in range(size)]
    rows += [(size + i, rows[0][1]) for i in range(200)] + [(None, [1] * 6), (size + 500, None), (3, rows[3][1])]
    vectors = spark.createDataFrame([(*r, 0) for r in rows], "vec_id int, vector array<long>, rank int")
    got = top_vectors(vectors, vectors.filter("vec_id % 50 = 0"), query_block=7)
    want = []
    for query, q in {r for r in ((i, tuple(v)) for i, v in rows if i is not None and v) if r[0] % 50 == 0}:
        scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in rows if v and i is not None and i != query)
        want += [(query, k, i, -s) for k, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
    assert top_vectors(vectors.limit(0), vectors).count() == top_vectors(vectors, vectors.limit(0)).count() == 0


def test_embeddings_become_whole_numbers(spark):
    rows = [([0.5, -0.001],), ([],), (None,), ([1.0, None],), ([float("nan")],), ([float("-inf"), 1.0],)]
    got = spark.createDataFrame(rows, "e array<float>").select(whole_numbers("e").alias("v")).collect()
    assert [r.v for r in got] == [[128, -1], [], None, None, None, None]
