"""Join helpers: broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formledger.session import shared_dir

# Lookups within both bounds are broadcast to every task.
DEFAULT_BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 100 << 20


def _kept(df: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """``df`` checkpointed, and whether its rows and the bytes of its values fit a broadcast."""
    shared_dir(df.sparkSession)
    kept = df.checkpoint()
    sizes = [F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) for c in kept.columns]
    rows, size = kept.agg(F.count("*"), F.sum(sum(sizes, F.lit(8)).cast("long"))).first()
    return kept, rows <= max_rows and (size or 0) <= BROADCAST_BYTES


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``df`` marked for broadcast when it has at most ``max_rows`` rows and 100 MB of values.

    It is checkpointed and measured first, so the decision rests on its real size, and a later
    call reads the tables as they are then.  Beyond the bounds the frame is returned unmarked
    and Spark plans a shuffle join, whose skewed partitions adaptive execution splits.
    """
    kept, small = _kept(df, max_rows)
    return F.broadcast(kept) if small else kept


# A key with more large-side rows than this is split over several tasks.
HOT_KEY_ROWS = 1_000_000


def skew_safe_join(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
                   row_id: list[str] | None = None, weight: str | None = None,
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, salt_buckets: int = 64,
                   hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Join a large, possibly skewed table to a smaller one without a hot task.

    When the small side is within the broadcast bound it is broadcast and the
    large side is never shuffled.  Otherwise the join is a shuffle join in
    which hot keys are salted: ``weight`` names a column of ``small`` holding
    the number of large-side rows of each key (the callers know it from their
    pre-aggregation).  Keys above ``hot_rows`` rows form the hot set; it has at
    most (large rows / ``hot_rows``) entries, so it is broadcast.  A hot key gets one
    salt per ``hot_rows`` rows.  Its large rows take a salt from a hash of their ``row_id``
    columns (deterministic, so a recomputed task sees the same salt) and the small side
    repeats it once per salt; every other key keeps salt 0 and is not repeated.  Without
    ``weight`` every key is treated as hot, with ``salt_buckets`` salts.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    kept, small_enough = _kept(small, max_broadcast_rows)
    if small_enough:
        return big.join(F.broadcast(kept), on, how)
    row_hash = F.xxhash64(*[F.col(c) for c in row_id or big.columns])
    if weight is None:
        salted_big = big.withColumn("_salt", F.pmod(row_hash, F.lit(salt_buckets)))
        salted_small = kept.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salt_buckets - 1).cast("long"))))
    else:
        hot = F.broadcast(kept.filter(F.col(weight) > hot_rows).groupBy(*on)
                          .agg(F.ceil(F.max(weight) / hot_rows).alias("_salts")))
        salts = F.coalesce("_salts", F.lit(1))
        salted_big = big.join(hot, on, "left").withColumn("_salt", F.pmod(row_hash, salts)).drop("_salts")
        salted_small = (kept.join(hot, on, "left")
                        .withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), salts - 1))).drop("_salts"))
    return salted_big.join(salted_small, [*on, "_salt"], how).drop("_salt")


# Rows of one key that a cell of a grid takes from each side.
CELL_ROWS = 20_000


def grid_join(left: DataFrame, right: DataFrame, on: str, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Inner join on ``on`` for keys that repeat on both sides, where the pairs outgrow the rows.

    A key with more than ``cell_rows`` rows on a side is laid out as a grid: its left rows are dealt over the
    grid's rows and its right rows over the columns, and each cell is joined by itself.  Every pair meets in
    exactly one cell, and no task makes more than about ``cell_rows`` squared pairs of a key.  Other keys are
    one cell.  NULL keys match nothing.
    """
    sizes = (left.groupBy(on).agg(F.count("*").alias("_n_left"))
             .join(right.groupBy(on).agg(F.count("*").alias("_n_right")), on)
             .filter(F.greatest("_n_left", "_n_right") > cell_rows)
             .select(on, F.ceil(F.col("_n_left") / cell_rows).alias("_rows"), F.ceil(F.col("_n_right") / cell_rows).alias("_columns")))
    large = bounded_broadcast(sizes)
    rows, columns = (F.coalesce(c, F.lit(1)) for c in ("_rows", "_columns"))

    def dealt(df: DataFrame, own: str, own_cells, other: str, other_cells) -> DataFrame:
        place = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), own_cells)
        return (df.join(large, on, "left").withColumn(own, place)
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), other_cells - 1))).drop("_rows", "_columns"))

    return (dealt(left, "_row", rows, "_column", columns)
            .join(dealt(right, "_column", columns, "_row", rows), [on, "_row", "_column"]).drop("_row", "_column"))
