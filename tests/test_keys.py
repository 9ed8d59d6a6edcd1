import random

import pytest
from pyspark.sql import functions as F

from formledger.operators.joins import grid_join
from formledger.operators.keys import prefix_sums, sequential_ids


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_sequential_ids_match_sorted_position(spark, partitions):
    rng = random.Random(partitions)
    rows = list({(rng.choice([None, "a", "B", "é", "zz"]), rng.randint(0, 500)) for _ in range(400)})
    df = spark.createDataFrame(rows, "name string, k int")
    got = sequential_ids(df, ["name", "k"], "id", start=11, partitions=partitions).collect()
    # brute force: NULLs first, then code-point order
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    assert sorted((r.id, r.name, r.k) for r in got) == [(11 + i, n, k) for i, (n, k) in enumerate(want)]


@pytest.mark.parametrize("partitions", [1, 5])
def test_prefix_sums_match_brute_force(spark, partitions):
    rng = random.Random(7)
    rows = [(i, rng.choice([None, 0, 1, 5, 40])) for i in range(300)]
    df = spark.createDataFrame(rows, "k long, v int")
    got = {r.k: r.before for r in prefix_sums(df, ["k"], "v", "before", partitions=partitions).collect()}
    total = 0
    for k, v in rows:
        assert got[k] == total
        total += v or 0


def test_ids_independent_of_input_partitioning(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"))
    a = sequential_ids(df.repartition(1), ["k"], partitions=4).collect()
    b = sequential_ids(df.repartition(13), ["k"], partitions=9).collect()
    assert sorted(a) == sorted(b)


def test_grid_join_keeps_every_pair_of_a_key_repeated_on_both_sides(spark):
    left = spark.createDataFrame([("hot", i) for i in range(250)] + [("few", 1), ("few", 1), ("left", 2), (None, 3)], "k string, a int")
    right = spark.createDataFrame([("hot", i) for i in range(130)] + [("few", 7), ("right", 8), (None, 9)], "k string, b int")
    joined = grid_join(left, right, "k", cell_rows=40)
    got = sorted(tuple(r) for r in joined.collect())
    assert joined.columns == ["k", "a", "b"]
    assert got == sorted([("hot", a, b) for a in range(250) for b in range(130)] + [("few", 1, 7)] * 2)
    assert grid_join(left.limit(0), right, "k").count() == 0
