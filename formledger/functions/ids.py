"""Batch id and file name Column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A returned batch id: digits, optionally a fraction that is dropped.
_BATCH_ID_TEXT = r"^([0-9]+)(\.[0-9]*)?\z"


def parse_batch_id(c: Column) -> Column:
    """Read a returned sheet's batch id cell as a long, or NULL.

    Spaces around the value are trimmed; ``0070000001``, ``70000001.0`` and
    ``70000001`` all give 70000001.  Blank, text and ids too large for a long
    give NULL instead of failing the job.
    """
    trimmed = F.trim(c)
    whole = F.regexp_extract(trimmed, _BATCH_ID_TEXT, 1)
    digits = F.regexp_replace(whole, r"^0+(?=[0-9])", "")
    return F.when(trimmed.rlike(_BATCH_ID_TEXT) & (F.length(digits) <= 19),
                  digits.try_cast("long"))


def digits_or_null(c: Column) -> Column:
    """A long when the text is only decimal digits (no signs, no spaces), else NULL."""
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("long"))


def file_extension(path: Column) -> Column:
    """Lower-cased text after the last dot of the file name; '' when it has none."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))


def vendor_filename(batch_id: Column, extension: Column | None = None) -> Column:
    """The id zero-padded to at least ten digits, plus '.ext' when there is one.

    ``format_string('%010d')`` never truncates longer ids, unlike ``lpad``.
    """
    padded = F.when(batch_id.isNotNull(), F.format_string("%010d", batch_id))
    if extension is None:
        return padded
    return F.when(extension != F.lit(""), F.concat(padded, F.lit("."), extension)).otherwise(padded)
