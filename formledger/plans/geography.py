"""Geography tables for QC: county codes, counties per state, and the ZIP lookup.

The county code file is a comma-separated text file inside the landing table;
the ZIP crosswalk is a decoded sheet table.  Both are small, fixed-size inputs,
which is why QC can broadcast what is built here (after a size check).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formledger.functions.text import zero_pad
from formledger.sources.inbound import COUNTY_FILE, file_lines, inbound_files
from formledger.sources.tables import Tables


class UnknownCountyCodes(ValueError):
    """The crosswalk names county codes that the county file lacks."""


def county_lines_from(files: DataFrame, path: str = COUNTY_FILE,
                      skip_header: bool = True) -> DataFrame:
    """Lines of the county file with at least four fields, as (line_no, fips, state, county).

    Fields split on commas with no quoting; fips is field 2 + field 3 as text,
    state and the county label ('NAME, ST') are upper-cased.  Shorter lines and
    the header line are dropped.
    """
    lines = file_lines(files, path)
    if skip_header:
        lines = lines.filter(F.col("line_no") > 0)
    fields = F.split(F.col("line"), ",")
    state = F.upper(fields.getItem(0))
    return (lines.filter(F.size(fields) >= 4)
            .select("line_no",
                    F.concat(fields.getItem(1), fields.getItem(2)).alias("fips"),
                    state.alias("state"),
                    F.concat(F.upper(fields.getItem(3)), F.lit(", "), state).alias("county")))


def county_codes_from(lines: DataFrame) -> DataFrame:
    """One row per code; when a code repeats, its last line wins."""
    return lines.groupBy("fips").agg(
        F.max_by(F.struct("state", "county"), F.col("line_no")).alias("v")
    ).select("fips", "v.state", "v.county")


def state_counties_from(lines: DataFrame) -> DataFrame:
    """Sorted distinct county labels per non-empty state, before repeats are removed."""
    return (lines.filter(F.col("state") != F.lit(""))
            .groupBy("state")
            .agg(F.array_sort(F.collect_set("county")).alias("counties"))
            .select("state", "counties", F.size("counties").alias("n_counties")))


def crosswalk_codes(crosswalk: DataFrame) -> DataFrame:
    """Crosswalk rows with a ZIP, both codes zero-padded back to five characters."""
    return (crosswalk.filter(F.col("zip") != F.lit(""))
            .select(zero_pad(F.col("zip")).alias("zip"), zero_pad(F.col("county")).alias("fips")))


def zip_lookup_from(crosswalk: DataFrame, codes: DataFrame, check: bool = True) -> DataFrame:
    """Sorted distinct states and county labels of each ZIP.

    With ``check`` the job first fails, naming every such code, when the
    crosswalk refers to county codes the county file does not have.
    """
    pairs = crosswalk_codes(crosswalk)
    if check:
        unknown = [r.fips for r in pairs.join(codes, "fips", "left_anti")
                   .select("fips").distinct().orderBy("fips").collect()]
        if unknown:
            raise UnknownCountyCodes(f"crosswalk county codes missing from the county file: {unknown}")
    return (pairs.join(codes, "fips")
            .groupBy("zip")
            .agg(F.array_sort(F.collect_set("state")).alias("states"),
                 F.array_sort(F.collect_set("county")).alias("counties")))


def county_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the county code file into one entry per five-digit county code."""
    return county_codes_from(county_lines_from(inbound_files(spark, tables, "path", "content")))


def state_counties(spark: SparkSession, tables: str) -> DataFrame:
    """The counties of each state from the county code file."""
    return state_counties_from(county_lines_from(inbound_files(spark, tables, "path", "content")))


def zip_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """The ZIP crosswalk resolved to the states and county labels each ZIP lies in."""
    codes = county_codes(spark, tables)
    return zip_lookup_from(Tables(spark, tables)("zip_crosswalk", "zip", "county"), codes)


# Reference SQL for the geography tables, written for DuckDB.
_COUNTY_LINES_SQL = """
WITH raw AS (
  SELECT unnest(string_split(decode(content), chr(10))) AS line,
         generate_subscripts(string_split(decode(content), chr(10)), 1) - 1 AS line_no
  FROM inbound_files WHERE path = 'geo/national_county.txt'),
f AS (SELECT line_no, string_split(line, ',') AS p FROM raw WHERE line_no > 0),
lines AS (
  SELECT line_no, p[2] || p[3] AS fips, upper(p[1]) AS state,
         upper(p[4]) || ', ' || upper(p[1]) AS county
  FROM f WHERE len(p) >= 4)
"""

COUNTY_CODES_SQL = _COUNTY_LINES_SQL + """
SELECT fips, arg_max(state, line_no) AS state, arg_max(county, line_no) AS county
FROM lines GROUP BY fips
"""

STATE_COUNTIES_SQL = _COUNTY_LINES_SQL + """
SELECT state, list_sort(list_distinct(list(county))) AS counties,
       CAST(len(list_distinct(list(county))) AS INTEGER) AS n_counties
FROM lines WHERE state <> '' GROUP BY state
"""

ZIP_LOOKUP_SQL = _COUNTY_LINES_SQL + """,
codes AS (SELECT fips, arg_max(state, line_no) AS state, arg_max(county, line_no) AS county
          FROM lines GROUP BY fips),
x AS (
  SELECT CASE WHEN length(zip) < 5 THEN lpad(zip, 5, '0') ELSE zip END AS zip,
         CASE WHEN length(county) < 5 THEN lpad(county, 5, '0') ELSE county END AS fips
  FROM zip_crosswalk WHERE zip <> '')
SELECT x.zip, list_sort(list_distinct(list(codes.state))) AS states,
       list_sort(list_distinct(list(codes.county))) AS counties
FROM x JOIN codes USING (fips) GROUP BY x.zip
"""
