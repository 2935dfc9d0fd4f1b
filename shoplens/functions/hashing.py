"""Seeded, order-independent pseudo-random keys for sampling and splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_md5(seed: int, key: Column | str) -> Column:
    """Lower-case hex MD5 of ``"<seed>:<key>"``; the same in every engine and every run."""
    col = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), col.cast("string")))
