"""Removal of repeated and nearly repeated lines across a corpus.

Equal lines are found by hash. Nearly equal ones differ by at most one word in five: added, left
out or replaced. They meet by their rarest words: a line that allows for k edits sends out its k + 1
rarest words, as hashed keys. Two lines within k edits always have one of these in common. Each line is
compared word by word with the likeliest of the earliest lines that share its keys, and with all that it meets
if that one is not near.
Only Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.frames import passing_storage, small_side, stored

#: one edit for so many words, a similarity of 0.8; shorter lines are only compared for equality
WORDS_PER_EDIT = 5
#: words are counted in so many slots, by hash
_SLOTS = 1 << 18
#: a key has the level of its word above so many bits of the word's hash
_KEY_BITS = 40
#: columns of 64 bits each; each word of a line flips a bit in one of the first four. Words with one more bit in
#: their hash flip it also in one of the last four, which only very long lines have
_PARITIES = [f"parity{i}" for i in range(8)]
#: lines meet in three groups: the longer they are, the more bits it takes to tell them apart
_LONG_LINE, _VERY_LONG_LINE = 100, 250
#: code points from here on have no gap
_FIRST_GLYPH, _GLYPHS = 0xE000, 0x110000 - 0xE000


def _words(line: Column) -> Column:
    return F.split(line, " ")


def _edits(words: Column) -> Column:
    """Edits that a line of so many words allows for."""
    return F.floor(words / WORDS_PER_EDIT).cast("int")


def _least_near(words: int) -> int:
    """The fewest words of a line that is near one of at least so many."""
    return words - words // WORDS_PER_EDIT


def _slot(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(_SLOTS - 1)).cast("int")


def _level(count: Column) -> Column:
    """``count`` on a logarithmic scale up to 127."""
    return F.least(F.lit(127), F.floor(4 * F.log2(count)))


def _commonness(lines: DataFrame) -> bytes:
    """The level of the number of words in each slot."""
    words = lines.select(F.explode(_words(F.col("raw"))).alias("word"))
    counts = words.groupBy(_slot(F.xxhash64("word")).alias("slot")).count()
    found = counts.select("slot", _level(F.col("count")).cast("byte").alias("level")).toArrow()
    levels = np.zeros(_SLOTS, np.uint8)
    levels[found["slot"].to_numpy()] = found["level"].to_numpy()
    return levels.tobytes()


def _with_keys(lines: DataFrame, commonness: bytes) -> DataFrame:
    """Adds ``size`` in words, ``keys`` and parities to ``lines``; they are null for short lines.

    Any order of the words that is the same for all lines gives complete keys; common words come last
    as many lines have them.
    """
    long = F.substring_index("raw", " ", WORDS_PER_EDIT - 1) != F.col("raw")
    hashes = F.when(long, F.transform(_words(F.col("raw")), lambda w: F.xxhash64(w)))

    def ranked(hashed: Column) -> Column:
        level = F.ascii(F.substring(F.lit(commonness), _slot(hashed) + 1, F.lit(1)).cast("string"))
        return F.shiftleft(level.cast("long"), _KEY_BITS).bitwiseOR(F.shiftrightunsigned(hashed, 64 - _KEY_BITS))

    size, none = F.size("hashes"), F.lit(0).cast("long")

    def parity(part: int) -> Column:
        def flipped(bits: Column, hashed: Column) -> Column:
            here = F.shiftrightunsigned(hashed, 62) == part % 4
            if part >= 4:
                here &= F.shiftrightunsigned(hashed, 55).bitwiseAND(F.lit(1)) == 1
            at = F.shiftrightunsigned(hashed, 56).cast("int")
            return bits.bitwiseXOR(F.call_function("shiftleft", here.cast("long"), at))

        bits = F.aggregate("hashes", none, flipped)
        return bits if part < 4 else F.when(size >= _least_near(_VERY_LONG_LINE), bits).otherwise(none)

    rarest = F.slice(F.sort_array(F.transform("hashes", ranked)), F.lit(1), _edits(size) + 1)
    return lines.withColumn("hashes", hashes).select(
        *lines.columns,
        F.when(F.col("hashes").isNotNull(), size).alias("size"),
        F.array_distinct(rarest).alias("keys"),
        *(parity(part).alias(name) for part, name in enumerate(_PARITIES)),
    )


def _within_bound(a: Column, b: Column, n: Column) -> Column:
    """Whether two strings differ by at most one character for five of ``n``."""
    return F.call_function("levenshtein", a, b, F.floor(n / WORDS_PER_EDIT).cast("int")) >= 0


def _verified(pairs: DataFrame, texts: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The ``id`` of each of the ``pairs`` that are within the edit bound."""
    other = texts.select(*(F.col(c).alias(f"{c}2") for c in texts.columns))
    longer = F.greatest("n", "n2")
    # a sketch has one character for each word, so lines are at least as far apart as their sketches
    likely = store(
        pairs.join(texts.drop("raw"), "id")
        .join(other.drop("raw2"), F.col("other") == F.col("id2"))
        .where(_within_bound(F.col("sketch"), F.col("sketch2"), longer))
        .select("id", "other")
    )
    both = likely.join(texts.drop("sketch"), "id").join(other.drop("sketch2"), F.col("other") == F.col("id2"))
    both = both.select("id", "n", "n2", _words(F.col("raw")).alias("words"), _words(F.col("raw2")).alias("words2"))
    known = F.array_distinct(F.concat("words", "words2")).alias("known")
    # a generated row, so that the list of known words is made once and not for every word
    both = both.select(longer.alias("longer"), F.inline(F.array(F.struct("id", "words", "words2", known))))

    def numbered(words: str) -> Column:
        """One character for each word, different for different words of the two lines."""

        def glyph(word: Column) -> Column:
            number = F.pmod(F.array_position("known", word), F.lit(_GLYPHS)) + _FIRST_GLYPH
            return F.lpad(F.hex(number), 8, "0")

        return F.decode(F.unhex(F.array_join(F.transform(words, glyph), "")), "UTF-32")

    return both.where(_within_bound(numbered("words"), numbered("words2"), F.col("longer"))).select("id").distinct()


def _near_lines(distinct: DataFrame, lines: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The ``id`` of each of the ``distinct`` lines that is within the edit bound of one with a smaller id.

    Ids are positive. Each line is first compared with the earliest ones that it shares a key with. That settles
    most lines of a large group of near copies, so that the group never meets as a whole.
    """

    def sent(known: DataFrame) -> list[DataFrame]:
        """For each group of lengths, a row for each key of a line, with the bits that tell its lines apart."""
        bits = [F.col(name) for name in _PARITIES]
        split = [both.bitwiseXOR(one) for both, one in zip(bits, bits[4:])] + bits[4:]
        size, line = F.col("size"), ("id", "size", F.explode("keys").alias("key"))
        groups = [
            (size < _LONG_LINE, [bits[0].bitwiseXOR(bits[2]), bits[1].bitwiseXOR(bits[3])]),
            (size.between(_least_near(_LONG_LINE), _VERY_LONG_LINE - 1), bits[:4]),
            (size >= _least_near(_VERY_LONG_LINE), split),
        ]
        return [known.where(own).select(*line, *(b.alias(n) for b, n in zip(told, _PARITIES))) for own, told in groups]

    def may_be_near(told: list[str]) -> tuple[Column, Column]:
        """Whether lines ``a`` and ``b`` may be near, by sizes and parities, and how many bits differ."""
        edits = _edits(F.greatest("a.size", "b.size"))
        # an edit flips two bits at most
        flips = reduce(Column.__add__, (F.bit_count(F.col(f"a.{p}").bitwiseXOR(F.col(f"b.{p}"))) for p in told))
        return (F.abs(F.col("a.size") - F.col("b.size")) <= edits) & (flips <= 2 * edits), flips

    def with_earliest(group: DataFrame) -> DataFrame:
        """Lines and the earliest one for each of their keys, if they may be near."""
        told = group.columns[3:]
        line = F.struct("id", "size", *told)
        earliest = F.first(line).over(Window.partitionBy("key").orderBy("id"))
        near, flips = may_be_near(told)
        led = group.select(line.alias("a"), earliest.alias("b")).where("a.id > b.id").where(near)
        return led.select("a.id", F.col("b.id").alias("other"), flips.alias("flips"))

    def with_all(group: DataFrame) -> DataFrame:
        """Lines with a positive id and all earlier ones that share a key, if they may be near."""
        near, _ = may_be_near(group.columns[3:])
        # both sides use the same columns, so that they are shuffled once
        other = F.abs("b.id")
        near &= (F.col("a.key") == F.col("b.key")) & (F.col("a.id") > other)
        return group.alias("a").join(group.alias("b"), near).select("a.id", other.alias("other"))

    def compared(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select("id").union(pairs.select("other")).distinct()
        wanted = store(wanted.join(distinct.select("id", "first"), "id").select("id", "first.*"))
        found = lines.join(small_side(wanted, wanted.count()), ["doc", "version", "pos"])
        words = _words(F.col("raw"))
        sketch = F.array_join(F.transform(words, lambda w: F.char(F.pmod(F.xxhash64(w), F.lit(127)) + 1)), "")
        texts = store(found.select("id", "raw", F.size(words).alias("n"), sketch.alias("sketch")))
        return store(_verified(pairs, texts, store))

    led = reduce(DataFrame.union, map(with_earliest, sent(distinct)))
    settled = compared(store(led.groupBy("id").agg(F.min_by("other", "flips").alias("other"))))
    # settled lines only serve others: with a negative id they are never the later line of a pair
    marked = distinct.join(small_side(settled.withColumn("near", F.lit(True)), settled.count()), "id", "left")
    marked = marked.withColumn("id", F.when(F.col("near"), -F.col("id")).otherwise(F.col("id")))
    met = reduce(DataFrame.union, map(with_all, sent(marked)))
    return settled.union(compared(store(met.distinct())))


def _removed_lines(documents: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Positions (``doc``, ``version``, ``pos``) of all lines with an earlier equal or near one."""
    lines = documents.select("doc", "version", F.posexplode(F.split("text", "\n")).alias("pos", "raw"))
    lines = lines.select("doc", "version", "pos", F.trim("raw").alias("raw")).where("raw != ''")
    place = F.struct("doc", "version", "pos")
    hashed = lines.withColumn("line", F.xxhash64("raw"))
    described = ["size", "keys", *_PARITIES]
    with passing_storage(documents.sparkSession) as unsorted:
        distinct = unsorted(
            _with_keys(hashed, _commonness(lines))
            .select("line", place.alias("place"), *described)
            .groupBy("line")
            .agg(F.min("place").alias("first"), F.count("*").alias("n"), *(F.first(name).alias(name) for name in described))
        )
        # ids in the order of the lines' first places
        distinct = store(distinct.orderBy("first").withColumn("id", F.monotonically_increasing_id() + 1))
    near = _near_lines(distinct, lines, store).withColumn("near", F.lit(True))
    repeated = distinct.select("id", "line", "first", "n").join(near, "id", "left").where("n > 1 OR near")
    return (
        hashed.select("doc", "version", "pos", "line")
        .join(repeated.drop("id"), "line")
        .where(F.coalesce("near", F.lit(False)) | (place != F.col("first")))
        .select("doc", "version", "pos")
    )


def remove_repeated_lines(
    documents: DataFrame, key: str = "doc_id", text: str = "text", into: str = "lines"
) -> DataFrame:
    """``documents`` with repeated lines taken out of ``text``, plus a struct ``into``.

    ``into`` has ``n_lines`` and ``n_removed``; a column of that name is replaced. A line goes if an
    earlier line of the corpus is equal to it, blanks at its ends aside. Among lines of at least five words,
    one also goes if it differs from an earlier one by at most one word for every five of the longer line.

    Earlier means a smaller ``key``, or a place further up in the same document, whether or not that line
    is removed itself. Blank lines stay. Null texts stay null, with no lines.

    Rows with a null key keep all their lines and make no others go. Rows that repeat a key and
    a text are the same document and keep the same lines; rows that repeat a key with another
    text are told apart by the texts' hashes.
    """
    doc, version = F.col(key).alias("doc"), F.xxhash64(text).alias("version")
    sources = documents.select(doc, version, F.col(text).alias("text")).where("doc IS NOT NULL")
    with passing_storage(documents.sparkSession) as store:
        places = _removed_lines(sources, store).groupBy("doc", "version")
        removed = stored(places.agg(F.sort_array(F.collect_set("pos")).alias("removed")))

    names = {c: f"c{i}" for i, c in enumerate(documents.columns)}
    source = documents.select(
        *(F.col(f"`{c}`").alias(n) for c, n in names.items()), F.xxhash64(text).alias("version")
    )
    joined = source.join(removed, (F.col(names[key]) == F.col("doc")) & (source["version"] == removed["version"]), "left")
    lines_of = F.split(names[text], "\n")
    gone = F.coalesce("removed", F.array().cast("array<int>"))

    def stretch(i: Column) -> Column:
        """The lines between the removed ones before and after."""
        start = F.coalesce(F.get("gone", i - 1) + 1, F.lit(0))
        end = F.coalesce(F.get("gone", i), F.size("all"))
        return F.slice("all", start + 1, end - start)

    parts = joined.select(*names.values(), lines_of.alias("all"), gone.alias("gone"))
    left = F.flatten(F.transform(F.sequence(F.lit(0), F.size("gone")), stretch))
    cleaned = F.when(F.size("gone") == 0, F.col(names[text])).otherwise(F.array_join(left, "\n"))
    counts = F.struct(
        F.coalesce(F.size("all"), F.lit(0)).cast("long").alias("n_lines"),
        F.size("gone").cast("long").alias("n_removed"),
    )
    return parts.select(
        *((cleaned if c == text else F.col(n)).alias(c) for c, n in names.items() if c.lower() != into.lower()),
        counts.alias(into),
    )
