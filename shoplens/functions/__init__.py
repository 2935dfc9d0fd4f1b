"""Column expressions and distributed helpers shared by the operators."""

from shoplens.functions.dates import days_between, utc_date, utc_month
from shoplens.functions.hashing import seeded_md5
from shoplens.functions.ranking import (
    exact_quantiles,
    exact_quantiles_many,
    ntile_of_position,
    with_positions,
    with_running_totals,
)
from shoplens.functions.text import decimal_text

__all__ = [
    "days_between",
    "decimal_text",
    "exact_quantiles",
    "exact_quantiles_many",
    "ntile_of_position",
    "seeded_md5",
    "utc_date",
    "utc_month",
    "with_positions",
    "with_running_totals",
]
