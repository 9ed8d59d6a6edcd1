"""Intake backlog: drops in the landing folder that no published intake run has registered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formledger.sources.tables import Tables

DAY_MICROS = 86_400_000_000


def intake_backlog_from(files: DataFrame, log: DataFrame) -> DataFrame:
    """Unregistered drops with their file count, arrival times, age and stopped runs.

    ``files`` has ``path`` and ``modificationTime``, ``log`` one row per run and drop.  Age is
    measured in whole days up to the newest file of the folder, not to the day of the run.
    """
    inside = F.substring("path", len("intake/") + 1, 1 << 30)
    end = F.instr(inside, "/")
    drops = (files.filter(F.col("path").startswith("intake/") & (end > 1))
             .groupBy(inside.substr(F.lit(1), end - 1).alias("drop"))
             .agg(F.count("*").alias("n_files"), F.min("modificationTime").alias("landed_at"),
                  F.max("modificationTime").alias("last_file_at")))
    runs = log.groupBy("drop").agg(F.count("published_at").alias("published"), F.count("*").alias("runs"))
    newest = files.select(F.max(F.unix_micros("modificationTime"))).scalar()
    return (drops.join(runs, "drop", "left").filter("coalesce(published, 0) = 0").select(
        "drop", "n_files", "landed_at", "last_file_at",
        F.floor((newest - F.unix_micros("landed_at")) / DAY_MICROS).cast("int").alias("age_days"),
        F.coalesce("runs", F.lit(0)).alias("stopped_runs")))


def intake_backlog(spark: SparkSession, tables: str) -> DataFrame:
    """The backlog of the landing table, by the intake log."""
    t = Tables(spark, tables)
    return intake_backlog_from(t("inbound_files", "path", "modificationTime"), t("intake_log", "drop", "published_at"))


INTAKE_BACKLOG_SQL = """
WITH f AS (SELECT split_part(substr(path, 8), '/', 1) AS d, modificationTime AS m
           FROM inbound_files WHERE path LIKE 'intake/%/%')
SELECT d AS "drop", count(*) AS n_files, min(m) AS landed_at, max(m) AS last_file_at,
       ((SELECT max(epoch_us(modificationTime)) FROM inbound_files) - epoch_us(min(m))) // 86400000000 AS age_days,
       (SELECT count(*) FROM intake_log l WHERE l."drop" = d) AS stopped_runs
FROM f WHERE d NOT IN (SELECT "drop" FROM intake_log WHERE published_at IS NOT NULL) GROUP BY d
"""
