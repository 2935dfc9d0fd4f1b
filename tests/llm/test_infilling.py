"""Infilling texts against a plain reading of the rules over characters, not bytes."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from shoplens.llm import infilling
from shoplens.llm.infilling import CharacterPlaces

# made-up texts: characters of one to four bytes, line feeds in odd places, forged markers
TEXTS = [
    "one\ntwo\nthree\nfour",
    "é\n\n漢字\n🙂 x\n",
    "\n",
    "no line feed",
    "carriage\r\nreturn same line\n",
    "a < P> near miss <\n<\nS>",
    "forged <M> marker\nsecond",
    "",
    None,
    "é" * 9000 + "\n" + "x🙂" * 4000,
]


def _expected(key, text, unit):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "lines" else list(text)
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["lines", "characters"])
def test_rearranged_texts_and_their_restoration(spark, unit):
    rows = [(i, t) for i, t in enumerate(TEXTS * 6)] + [(None, "null\nkey"), (3, "repeated\nkey")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'old' AS infilling")
    made = infilling.rearrange_documents(frame, unit=unit)
    back = infilling.restored_text(made["infilling.output"], made["infilling.form"])
    found = made.select("doc_id", "text", "infilling", back.alias("back")).collect()
    assert len(found) == len(rows)
    for row in found:
        assert tuple(row["infilling"]) == _expected(row["doc_id"], row["text"], unit)
        assert row["back"] == (row["text"] or "")
    assert {r["infilling"]["form"] for r in found} == {"plain", "psm", "spm"}
    assert infilling.rearrange_documents(frame.limit(0)).count() == 0


def test_share_of_rearranged_texts(spark):
    frame = spark.range(2000).selectExpr("id AS doc_id", "'some\nlines\nhere' AS text")
    made = infilling.rearrange_documents(frame, percent=30, suffix_first=0)
    forms = {r["form"]: r["count"] for r in made.groupBy("infilling.form").count().collect()}
    assert set(forms) == {"plain", "psm"} and 500 < forms["psm"] < 700


def test_places_in_characters_and_bytes():
    text = "aé漢🙂b" * 50
    places = CharacterPlaces(text.encode())
    starts = np.cumsum([0, *(len(c.encode()) for c in text)]).tolist()
    assert [places.byte(i) for i in range(len(text) + 1)] == starts
    assert [places.character(b) for b in starts] == list(range(len(text) + 1))
