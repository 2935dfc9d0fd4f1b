"""The sample tables as plain Python rows, for results worked out row by row."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq

UTC = dt.timezone.utc


def day_of(moment: dt.datetime) -> dt.date:
    return moment.astimezone(UTC).date() if moment.tzinfo else moment.date()


class Shop:
    """The raw tables as lists of dicts, and what the reports are made of."""

    def __init__(self, folder: str):
        self.folder = folder
        read = {
            t: pq.read_table(f"{folder}/{t}.parquet").to_pylist()
            for t in ("order_items", "products", "shop_users", "web_events")
        }
        self.users = {u["id"]: u for u in read["shop_users"]}
        self.products = {p["id"]: p for p in read["products"]}
        self.events = list({e["id"]: e for e in read["web_events"]}.values())
        self.items = {line["id"]: line for line in read["order_items"]}
        self.lines = [
            line
            for line in self.items.values()
            if line["status"] not in (None, "Cancelled")
            and line["user_id"] in self.users
            and line["product_id"] in self.products
        ]
        for line in self.lines:
            line["category"] = self.products[line["product_id"]]["category"]
            line["country"] = self.users[line["user_id"]]["country"]
        self.latest = max(line["created_at"] for line in self.lines)
        self.cutoff = day_of(self.latest) - dt.timedelta(days=90)

    def by(self, *keys, lines=None) -> dict:
        groups = defaultdict(list)
        for line in self.lines if lines is None else lines:
            groups[tuple(line[k] for k in keys) if len(keys) > 1 else line[keys[0]]].append(line)
        return groups
