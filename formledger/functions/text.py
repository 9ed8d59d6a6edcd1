"""Text Column functions; all are built-in expressions that stay in codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as a strip() of Python text sees it: ASCII white space, the
# information separators 0x1C-0x1F, NEL and every Unicode space separator.
_WS = r"[\s\x1c-\x1f\x85\p{Z}]"
_EDGE_WS = rf"^{_WS}+|{_WS}+$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (NULL stays NULL).

    ``F.trim`` only removes spaces; vendor cells also carry tabs, line breaks
    and non-breaking spaces.
    """
    return F.regexp_replace(c, _EDGE_WS, "")


def is_blank(c: Column) -> Column:
    """NULL or the empty string; a cell of spaces is not blank."""
    return c.isNull() | (c == F.lit(""))


def not_blank(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def or_empty(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def zero_pad(c: Column, width: int = 5) -> Column:
    """Left-pad with zeros to ``width`` when shorter; longer text is kept whole.

    ``lpad`` alone would cut longer values, so it only applies to short ones.
    """
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def utf8_lines(content: Column) -> Column:
    """Split binary file content, decoded as UTF-8, on line feeds."""
    return F.split(F.decode(content, "UTF-8"), "\n")
