"""Evaluate parsed columns once, whatever filters follow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_once(checked: DataFrame) -> DataFrame:
    """Keep later filters on parsed columns from re-running the parse.

    The optimizer moves a filter on derived columns below the projection that
    derives them, substituting each column's whole expression into the
    predicate, so regular expressions and JSON reads would run again, once
    per reference.  Passing each row through a one-row generator keeps such
    filters above it: each row is parsed exactly once.
    """
    cols = checked.columns
    return checked.select(F.inline(F.array(F.struct(*cols))))
