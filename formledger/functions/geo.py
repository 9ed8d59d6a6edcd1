"""Geography Column functions for the QC checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formledger.functions.text import or_empty


def county_kind(state: Column) -> Column:
    """The county kind a state's labels use: BOROUGH in AK, PARISH in LA, else COUNTY."""
    st = F.upper(state)
    return (F.when(st == F.lit("AK"), F.lit("BOROUGH"))
            .when(st == F.lit("LA"), F.lit("PARISH"))
            .otherwise(F.lit("COUNTY")))


def county_label(county: Column, state: Column) -> Column:
    """Upper-cased '<county> <KIND>, <state>', blank parts as ''; never trimmed."""
    return F.upper(F.concat(or_empty(county), F.lit(" "), county_kind(or_empty(state)),
                            F.lit(", "), or_empty(state)))
