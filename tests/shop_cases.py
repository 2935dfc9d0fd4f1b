"""Small shop tables built in code for hand-checked cases.

All names, countries, prices and dates here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.tables import SOURCE_SCHEMAS


def _ts(day: str | None) -> dt.datetime | None:
    if day is None:
        return None
    return dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)


# (id, order_id, user_id, product_id, status, created_at, returned_at, sale_price)
LINES = [
    (1, 10, 1, 1, "Complete", "2024-01-05", None, 10.0),
    (2, 10, 1, 2, "Returned", "2024-01-05", "2024-01-09", 20.0),
    (3, 11, 1, 1, "Complete", "2024-03-10", None, 30.0),
    (4, 12, 1, 3, "Complete", "2024-06-30", None, 40.0),
    (5, 20, 2, 1, "Complete", "2024-01-31", None, 15.0),
    (6, 20, 2, 2, "Complete", "2024-01-31", None, 25.0),
    (7, 21, 2, 2, "Complete", "2024-02-01", None, 5.0),
    (8, 30, 3, 3, "Complete", "2024-03-31", None, 50.0),
    (9, 31, 3, 3, "Complete", "2024-04-01", None, 60.0),
    (10, 40, 4, 1, "Complete", "2024-05-15", None, 70.0),
    (11, 50, 5, 2, "Complete", "2024-02-20", None, 8.0),
    (12, 50, 5, 2, "Complete", "2024-02-20", None, 8.0),
    (13, 60, 6, 1, "Cancelled", "2024-07-15", None, 99.0),
    (14, 61, 6, 1, None, "2024-07-16", None, 99.0),
    (15, 70, 5, 9, "Complete", "2024-07-17", None, 99.0),
]

PRODUCTS = [(1, "A"), (2, "B"), (3, "C")]

USERS = [
    (1, "Brasil", "F", 30, "Search"),
    (2, "Brazil", "M", 40, "Email"),
    (3, "Germany", "F", 50, "Search"),
    (4, "Deutschland", "M", 25, "Organic"),
    (5, "Japan", "F", 35, "Email"),
    (6, "Japan", "M", 45, "Display"),
]


def shop_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``order_items``, ``products`` and ``shop_users`` of the hand-checked shop."""
    lines = spark.createDataFrame(
        [
            (i, o, u, p, 1000 + i, s, _ts(c), None, None, _ts(r), price)
            for i, o, u, p, s, c, r, price in LINES
        ],
        SOURCE_SCHEMAS["order_items"],
    )
    products = spark.createDataFrame(
        [(p, 1.0, cat, f"item {p}", "brand", 2.0, "Women", "0" * 32, 1) for p, cat in PRODUCTS],
        SOURCE_SCHEMAS["products"],
    )
    users = spark.createDataFrame(
        [
            (u, "Ana", "Lee", f"u{u}@example.com", age, g, None, None, None, None, c, 0.0, 0.0,
             src, _ts("2023-12-01"))
            for u, c, g, age, src in USERS
        ],
        SOURCE_SCHEMAS["shop_users"],
    )
    return lines, products, users


def web_events(spark: SparkSession, rows) -> DataFrame:
    """Clickstream rows ``(id, session_id, traffic_source, browser, event_type)``."""
    return spark.createDataFrame(
        [
            (i, None, n, s, _ts("2024-01-01"), _ts("2024-01-01"), "10.0.0.1", None, None, None,
             b, src, "/", e)
            for n, (i, s, src, b, e) in enumerate(rows)
        ],
        SOURCE_SCHEMAS["web_events"],
    )
