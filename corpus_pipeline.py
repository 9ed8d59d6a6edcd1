"""From raw documents to packed training sequences, in stages.

Each stage takes (spark, docs, tables) and returns what it kept; ``docs`` has the columns of
``documents``.  Rows are told apart by themselves, not by ``doc_id``, which can be missing or repeated.
``run`` writes each stage's result to the shared folder and hands it to the next.

A stage may only be given a written table: as it starts, the tables that the stage before it made on the way
to its result are deleted.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formledger.llm.exact_dedup import exact_duplicates
from formledger.llm.mixing import TARGETS, mix
from formledger.llm.near_duplicates import near_duplicates
from formledger.llm.packing import pack_documents
from formledger.llm.quality_rules import good_documents
from formledger.llm.staging import discard, first_of_groups, noting, numbered, staged
from formledger.llm.tokens import tokenizer_json
from formledger.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_on_the_way: list[str] = []


def _stage(first: bool = False) -> Callable[[Stage], Stage]:
    """Delete the tables of the stage before, and note those of this one; the first stage starts a new list."""
    def wrap(function: Stage) -> Stage:
        @wraps(function)
        def run_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
            _on_the_way.clear() if first else discard(spark, _on_the_way)
            with noting(_on_the_way):
                return function(spark, docs, tables)
        return run_stage
    return wrap


@_stage(first=True)
def drop_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return good_documents(docs)


@_stage()
def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of documents with equal text, keep the one with the smallest id."""
    rows = numbered(docs)
    groups = exact_duplicates(rows.select(F.col("row_id").alias("doc_id"), "row.text")).filter("group_size > 1")
    return first_of_groups(rows, groups.select(F.col("doc_id").alias("row_id"), F.col("keep_id").alias("group_id")))


@_stage()
def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, keep the smallest id."""
    rows = numbered(docs)
    groups = near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "row.text"))
    return first_of_groups(rows, groups.select(F.col("doc_id").alias("row_id"), F.col("component_id").alias("group_id")))


@_stage()
def mix_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop or repeat documents so that each language has its target share of as many tokens as before."""
    # rows with the same id and text get the same answer
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", "text").alias("mix_id"))
    rows = keyed.select(F.col("mix_id").alias("doc_id"), "row.text", F.col("row.lang").alias("domain"))
    rates = mix(rows, rows, TARGETS, math.inf).filter("copies <> 1").select(F.col("doc_id").alias("mix_id"), "copies")
    times = F.coalesce("copies", F.lit(1)).cast("int")
    return (keyed.join(staged(rates.distinct(), "copies"), "mix_id", "left")
            .select("row", F.explode(F.array_repeat(F.lit(0), times))).select("row.*"))


@_stage()
def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_json())


STAGES = [
    ("quality rules", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the whole ``documents`` table; returns the packed pieces."""
    docs = read_table(spark, tables, "documents")
    written: list[str] = []
    for name, stage in STAGES[:-1]:
        result = stage(spark, docs, tables)
        before = written[:]
        written.clear()
        with noting(written):
            docs = staged(result, name.replace(" ", "-"))
        discard(spark, before)
    return STAGES[-1][1](spark, docs, tables)
