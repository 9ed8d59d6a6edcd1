"""Reader for SQL text dumps, such as ``mysqldump`` writes.

A dump holds its rows in statements ``INSERT INTO "table" VALUES (...),(...);``, one
statement to a line.  Line breaks inside text are escaped, so a dump of any length can be cut
at line ends and read by many tasks; one line is what a task holds at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A value is quoted text, in which a backslash escapes the next character and a doubled quote
# is a quote, or a bare number or NULL.  Possessive groups keep long texts off the stack.
_VALUE = r"(?:'(?:[^'\\]++|\\.|'')*+'|[^'(),;\s]++)"
_ROW = rf"(?s)\({_VALUE}(?:,\s*+{_VALUE})*+\)\s*+[,;]\s*+"
_HEAD = r"""^INSERT INTO ["`]?([^"`\s(]+)["`]?\s*(?:\([^)]*\)\s*)?VALUES\s*"""

# What an escaped character stands for; any other character stands for itself.
_ESCAPES = {"0": "\0", "n": "\n", "r": "\r", "t": "\t", "b": "\b", "Z": "\x1a"}


def _unescaped(text: Column) -> Column:
    """Text without its escapes.  Escaped backslashes are cut out first, so that every backslash
    left in a piece begins an escape."""
    def piece(p: Column) -> Column:
        p = F.replace(p, F.lit("''"), F.lit("'"))
        for letter, character in _ESCAPES.items():
            p = F.replace(p, F.lit("\\" + letter), F.lit(character))
        return F.replace(p, F.lit("\\"), F.lit(""))
    return F.array_join(F.transform(F.split(text, r"\\\\", -1), piece), "\\")


def _cell(value: Column) -> Column:
    inner = F.substring(value, F.lit(2), F.length(value) - 2)
    return (F.when(value == "NULL", F.lit(None))
            .when(~value.startswith("'"), value)
            .when(F.contains(inner, F.lit("\\")) | F.contains(inner, F.lit("'")), _unescaped(inner))
            .otherwise(inner))


def read_sql_dump(spark: SparkSession, path: str) -> DataFrame:
    """One row per dumped row: ``table_name`` and ``cells``, its values in column order as text.

    NULL is NULL; an empty text and the text 'NULL' stay what they are.  Comments and other
    statements are passed over.  A statement that is cut off or holds anything but plain values
    stops the job, since its rows would be lost.
    """
    lines = spark.read.text(path).filter(F.col("value").startswith("INSERT INTO "))
    statements = lines.select(
        F.regexp_extract("value", _HEAD, 1).alias("table_name"),
        F.regexp_replace("value", _HEAD, "").alias("body"))
    rows = F.regexp_extract_all("body", F.lit(_ROW), F.lit(0))
    # Rows, each with the comma or semicolon after it, make up the whole statement.
    length = F.aggregate("rows", F.lit(0), lambda total, row: total + F.length(row))
    whole = (F.col("table_name") != "") & F.col("body").rlike(r";\s*+\z") & (length == F.length("body"))
    problem = F.concat(F.lit("unreadable INSERT statement: "), F.substring("body", 1, 200))
    checked = statements.withColumn("rows", rows).select(
        "table_name", F.explode(F.when(whole, F.col("rows")).otherwise(F.raise_error(problem))).alias("row"))
    values = F.regexp_extract_all("row", F.lit("(?s)" + _VALUE), F.lit(0))
    return checked.select("table_name", F.transform(values, _cell).alias("cells"))
