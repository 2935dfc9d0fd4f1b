"""Fill-in-the-middle training texts: a document cut in three, its middle moved to the end.

Cuts are made in characters or lines, but texts are cut as UTF-8 bytes. Only characters of several
bytes are recorded, with the bytes they take beyond one; between them, characters and bytes run in
step, so a binary search and one addition turn a place in characters into one in bytes, and back.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.frames import with_text_results

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_FIELDS = T.StructType(
    [
        T.StructField("n", T.LongType()),
        T.StructField("form", T.StringType()),
        T.StructField("prefix_chars", T.LongType()),
        T.StructField("middle_chars", T.LongType()),
        T.StructField("output", T.StringType()),
    ]
)


class CharacterPlaces:
    """Converts places in a UTF-8 text between characters and bytes."""

    def __init__(self, text: bytes):
        data = np.frombuffer(text, np.uint8)
        self.at_byte = np.flatnonzero(data >= 0xC0)
        lead = data[self.at_byte]
        excess = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.excess = np.r_[0, np.cumsum(excess)]
        self.at_character = self.at_byte - self.excess[:-1]
        self.length = len(text) - int(self.excess[-1])

    def byte(self, character: int) -> int:
        """The byte at which a character starts."""
        return character + int(self.excess[np.searchsorted(self.at_character, character)])

    def character(self, byte: int) -> int:
        """How many characters start before a byte."""
        return byte - int(self.excess[np.searchsorted(self.at_byte, byte)])


def line_starts(text: bytes) -> np.ndarray:
    """The byte at which each line starts, and the end of the text; line feeds end lines."""
    after = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return np.unique(np.r_[0, after, len(text)])


def rearranged(
    text: bytes, dice: tuple[int, int, int, int], unit: str, percent: int, suffix_first: int
) -> tuple[int, str, int | None, int | None, str]:
    """Number of units, form, characters of prefix and middle, and the text in that form."""
    places = CharacterPlaces(text)
    starts = line_starts(text) if unit == "lines" else None
    n = places.length if starts is None else len(starts) - 1
    marked = any(m.encode() in text for m in (PREFIX, SUFFIX, MIDDLE))
    if not text or marked or dice[2] % 100 >= percent:
        return n, "plain", None, None, text.decode("utf-8", "replace")
    cuts = sorted((dice[0] % (n + 1), dice[1] % (n + 1)))
    first, second = (places.byte(c) if starts is None else int(starts[c]) for c in cuts)
    prefix, middle, suffix = (p.decode("utf-8", "replace") for p in (text[:first], text[first:second], text[second:]))
    before = places.character(first)
    sizes = before, places.character(second) - before
    if dice[3] % 100 < suffix_first:
        return n, "spm", *sizes, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", *sizes, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def rearrange_documents(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    into: str = "infilling",
    unit: str = "lines",
    percent: int = 100,
    suffix_first: int = 50,
    seed: int = 7,
    keep_text: bool = True,
) -> DataFrame:
    """``documents`` plus a struct ``into`` with each whole text arranged for infilling.

    ``output`` holds the text in one of three forms: ``psm`` (prefix, suffix, middle), ``spm``
    (suffix, prefix, middle; for ``suffix_first`` in a hundred of the rearranged texts) or
    ``plain``. Of all texts, ``percent`` in a hundred are rearranged. ``n`` counts the lines or
    characters (``unit``) at which a text may be cut; both cuts are drawn evenly, so any part may be
    empty. ``prefix_chars`` and ``middle_chars`` count characters and are null in plain texts.

    Everything is drawn from a hash of ``seed`` and ``key``, so repeated keys are cut alike, null
    keys like an empty one, and a repeated run gives the same texts. Texts that already hold a marker
    stay plain, so every output can be turned back; null texts count as empty ones, which are plain.
    An existing column named as ``into`` is replaced.
    """
    if unit not in ("lines", "characters"):
        raise ValueError(f"unit must be lines or characters, not {unit}")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))), 256)

    def start():
        def work(texts, digests):
            rows = (
                rearranged(t or b"", tuple(int(d[i : i + 8], 16) for i in range(0, 32, 8)), unit, percent, suffix_first)
                for t, d in zip(texts, digests)
            )
            return list(zip(*rows))

        return work

    return with_text_results(documents, text, into, _FIELDS, start, keep_text, also=[drawn])


def restored_text(output: Column, form: Column) -> Column:
    """The original text of an ``output`` in the given ``form``."""
    parts = F.split(output, "|".join(re.escape(m) for m in (PREFIX, SUFFIX, MIDDLE)))
    first, second, third = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (
        F.when(form == "psm", F.concat(first, third, second))
        .when(form == "spm", F.concat(second, third, first))
        .otherwise(output)
    )
