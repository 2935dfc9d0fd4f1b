"""Small literal tables built inside the JVM.

``createDataFrame`` on Python rows runs a Python job to decode them; fixed lists (segment
labels, churn groups) and one-row results are instead expressed as literal structs, which
cost no job of their own and stay in whole-stage code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fields(schema: str) -> list[tuple[str, str]]:
    out = []
    for part in schema.split(","):
        name, kind = part.split()
        out.append((name, kind))
    return out


def literal_frame(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A DataFrame of ``rows`` with columns ``"name type, name type, ..."``."""
    fields = _fields(schema)
    if not rows:
        return spark.range(0).select(
            *[F.lit(None).cast(kind).alias(name) for name, kind in fields]
        )
    structs = [
        F.struct(*[F.lit(value).cast(kind).alias(name) for (name, kind), value in zip(fields, row)])
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))
