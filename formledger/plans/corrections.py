"""Suggesting the ZIP, state and county of records that fail the geography checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formledger.functions.text import strip_ws, zero_pad
from formledger.plans.geography import ZIP_LOOKUP_SQL
from formledger.plans.qc import KEY, Geography, flag_records
from formledger.sources.tables import Tables, spread


def geography_corrections_from(records: DataFrame, geo: Geography) -> DataFrame:
    """A suggestion for every record whose current ZIP does not agree with its state or county.

    The ZIP is read without its last four digits and with its leading zeros; a ZIP of several states takes the
    keyed one when it is among them, and one of several counties the only county that the keyed name begins.
    What stays open is NULL.  Outer white space and case do not matter.
    """
    flagged = flag_records(records.select(*KEY, "CurrentState", "CurrentZip", "County"), geo)
    wrong = flagged.filter(~(F.coalesce("CZIS", F.lit(False)) & F.coalesce("CZIC", F.lit(False))))
    keyed = strip_ws(F.col("CurrentZip"))
    plain = F.when(keyed.rlike("^[0-9]{5}-[0-9]{4}\\z"), F.substring(keyed, 1, 5)).when(
        keyed.rlike("^[0-9]{1,4}\\z"), zero_pad(keyed)).otherwise(keyed)
    state, county = F.upper(strip_ws(F.col("CurrentState"))), F.upper(strip_ws(F.col("County")))
    found = wrong.select(*KEY, plain.alias("_zip"), state.alias("_state"), county.alias("_county")).join(
        geo.zips.withColumnRenamed("zip", "_known"), F.col("_zip") == F.col("_known"), "left")
    found = found.withColumn("state", F.when(F.size("states") == 1, F.get("states", F.lit(0))).when(
        F.array_contains("states", F.col("_state")), F.col("_state")))
    found = found.withColumn("_there", F.filter("counties", lambda c: F.endswith(c, F.concat(F.lit(", "), "state"))))
    named = F.filter("_there", lambda c: (F.col("_county") != "") & (
        F.startswith(c, F.concat("_county", F.lit(" "))) | F.startswith(c, F.concat("_county", F.lit(",")))))
    return found.withColumn("_named", named).select(
        *KEY, F.col("_known").alias("zip"), "state",
        F.when(F.size("_there") == 1, F.get("_there", F.lit(0))).when(F.size("_named") == 1, F.get("_named", F.lit(0)))
        .alias("county"))


def geography_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Suggested ZIP, state and county for every keyed record that fails the geography checks."""
    records = spread(Tables(spark, tables)("keyed_records", *KEY, "CurrentState", "CurrentZip", "County"))
    return geography_corrections_from(records, Geography.load(spark, tables))


# Reference SQL for DuckDB; {zips} is the reference SQL of the ZIP lookup, {edge} matches outer white space.
_CORRECTIONS_SQL = r"""
WITH z AS ({zips}),
k AS (
  SELECT source_file, row_no, CurrentState AS s, CurrentZip AS zip, County AS c,
         regexp_replace(CurrentZip, '{edge}', '', 'g') AS tz, upper(regexp_replace(CurrentState, '{edge}', '', 'g')) AS ts,
         upper(regexp_replace(County, '{edge}', '', 'g')) AS tc
  FROM keyed_records),
bad AS (
  SELECT k.* FROM k LEFT JOIN z ON k.zip = z.zip
  WHERE coalesce(s, '') = '' OR z.zip IS NULL OR NOT list_contains(z.states, upper(s)) OR NOT list_contains(z.counties,
    upper(coalesce(c, '')) || CASE upper(s) WHEN 'AK' THEN ' BOROUGH' WHEN 'LA' THEN ' PARISH' ELSE ' COUNTY' END || ', ' || upper(s))),
f AS (
  SELECT bad.*, z.zip AS found, z.counties,
         CASE WHEN len(z.states) = 1 THEN z.states[1] WHEN list_contains(z.states, ts) THEN ts END AS state
  FROM bad LEFT JOIN z ON z.zip = CASE WHEN regexp_full_match(tz, '[0-9]{{5}}-[0-9]{{4}}') THEN left(tz, 5)
                                       WHEN regexp_full_match(tz, '[0-9]{{1,4}}') THEN lpad(tz, 5, '0') ELSE tz END),
g AS (SELECT *, list_filter(counties, lambda x: ends_with(x, ', ' || state)) AS there FROM f),
h AS (SELECT *, list_filter(there, lambda x: tc <> '' AND (starts_with(x, tc || ' ') OR starts_with(x, tc || ','))) AS named FROM g)
SELECT source_file, row_no, found AS zip, state,
       CASE WHEN len(there) = 1 THEN there[1] WHEN len(named) = 1 THEN named[1] END AS county
FROM h"""

GEOGRAPHY_CORRECTIONS_SQL = _CORRECTIONS_SQL.format(zips=ZIP_LOOKUP_SQL, edge=r"^[\s\x1c-\x1f\x85\p{Z}]+|[\s\x1c-\x1f\x85\p{Z}]+$")
