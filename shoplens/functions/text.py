"""Text rendering of values for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_text(value: Column, scale: int = 6) -> Column:
    """A double rounded to ``scale`` decimals, without trailing zeros (2.5, 3, -0.125)."""
    fixed = F.round(value, scale).cast(f"decimal(38,{scale})").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(fixed, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return F.when(trimmed == "-0", F.lit("0")).otherwise(trimmed)
