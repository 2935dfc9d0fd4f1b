"""Removal of passages that an earlier document already has, byte by byte.

Every byte covered by a string of 50 bytes that also starts in a document with a smaller id is
removed. In terms of suffix arrays: a string of 50 bytes goes if, among the suffixes of the
corpus in sorted order, its nearest neighbour with a smaller document id shares 50 bytes or more
with it, that is, if its longest previous factor has that length.

Sorting all suffixes would move each text fifty times over. Three exact shortcuts avoid that:

* Texts are cut into chunks of some hundred bytes at places that depend on the text alone. If an
  earlier document has the same chunk, all strings that start in it go at once.
* Every string is filed under the smallest hash of the 24-byte pieces in it. Equal strings are
  filed under the same hash, so a hash found in one document only rules its strings out.
* Only the strings left over are sorted, by a hash of their 50 bytes.

Documents travel in blocks of a few megabytes. A block sends one sorted list of distinct hashes
to each bucket, where the lists of all blocks are compared, and gets back a mark for each hash.
So a passage that a third of all documents share costs a bucket one entry for each block. Buckets
that would get an empty list get none, so the lists grow with the text, not with its square.
"""

from __future__ import annotations

import functools
import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.frames import stored, text_slices

LENGTH = 50
PIECE = 24
#: one chunk boundary for so many filing hashes
CHUNK_HASHES = 16
#: text whose hashes are compared in one bucket
BUCKET_BYTES = 16 << 20
#: positions that are hashed at once, so that the arrays stay in the processor's cache
_STEP = 1 << 16

_MIX = tuple(map(np.uint64, (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)))
_BLOCKS = "block bigint, size bigint, ids array<bigint>, sizes array<bigint>, packed binary"
_LISTS = "bucket int, block bigint, kind int, hashes binary, docs binary"
_MARKS = "block bigint, bucket int, kind int, marks binary"
_RESULT = "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
#: kinds of lists in the order in which they are compared
CHUNKS, FILED, STRINGS = range(3)


def _words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, without copying."""
    return np.ndarray((max(len(text) - 7, 0),), "<u8", text, strides=(1,))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * _MIX[3]
    return values ^ (values >> np.uint64(32))


def filing_hashes(text: np.ndarray) -> np.ndarray:
    """For each string of 50 bytes in ``text``, the smallest hash of a piece in it."""
    at = _words_at(text)
    count = len(text) - PIECE + 1
    hashes = at[:count] * _MIX[0]
    hashes ^= at[8 : 8 + count] * _MIX[1]
    hashes ^= at[16 : 16 + count] * _MIX[2]
    hashes ^= hashes >> np.uint64(29)
    hashes *= _MIX[3]
    width, span = LENGTH - PIECE + 1, 1
    while 2 * span <= width:
        hashes = np.minimum(hashes[:-span], hashes[span:])
        span *= 2
    return np.minimum(hashes[: len(hashes) - (width - span)], hashes[width - span :])


def string_hashes(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the 50 bytes from each start on."""
    at = _words_at(text)
    hashes = np.full(len(starts), _MIX[0])
    for offset in (0, 8, 16, 24, 32, 40, LENGTH - 8):
        hashes = _mixed(hashes ^ at[starts + offset]) * _MIX[1]
    return hashes


@dataclass
class Block:
    """Texts side by side, with the runs of strings that are filed under one hash."""

    ids: np.ndarray
    edges: np.ndarray
    text: np.ndarray

    def __post_init__(self):
        starts, hashes, docs = [], [], []
        for doc in np.flatnonzero(np.diff(self.edges) >= LENGTH).tolist():
            begin, end = self.edges[doc], self.edges[doc + 1]
            for at in range(begin, end - LENGTH + 1, _STEP):
                found = filing_hashes(self.text[at : min(at + _STEP + LENGTH - 1, end)])
                new = np.r_[0, np.flatnonzero(found[1:] != found[:-1]) + 1]
                starts.append(new + at)
                hashes.append(found[new])
                docs.append(np.full(len(new), doc))
        none = np.empty(0, np.int64)
        self.starts = np.concatenate([none, *starts])
        self.hashes = np.concatenate([np.empty(0, np.uint64), *hashes])
        self.docs = np.concatenate([none, *docs])
        last = np.r_[self.docs[1:] != self.docs[:-1], True][: len(self.docs)]
        self.stops = np.where(last, self.edges[self.docs + 1] - LENGTH + 1, np.r_[self.starts[1:], 0][: len(last)])
        cut = np.r_[True, last[:-1]][: len(last)] | (_mixed(self.hashes) % np.uint64(CHUNK_HASHES) == 0)
        self.chunk_of = np.cumsum(cut) - 1
        self.first_runs = np.flatnonzero(cut)

    def chunks(self) -> tuple[np.ndarray, np.ndarray]:
        """A hash of each chunk with the 49 bytes behind it, and its document."""
        ends = self.stops[np.r_[self.first_runs[1:], len(self.stops)] - 1] + LENGTH - 1
        view = memoryview(self.text)
        spans = zip(self.starts[self.first_runs].tolist(), ends.tolist())
        hashes = np.array([xxhash.xxh3_64_intdigest(view[a:b]) for a, b in spans], np.uint64)
        return hashes, self.docs[self.first_runs]

    def strings(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, hashes and documents of all strings in the chosen runs."""
        sizes = (self.stops - self.starts)[runs]
        before = np.cumsum(sizes) - sizes
        starts = np.arange(sizes.sum()) + np.repeat(self.starts[runs] - before, sizes)
        return starts, string_hashes(self.text, starts), np.repeat(self.docs[runs], sizes)


@dataclass
class Distinct:
    """The distinct hashes of a block by bucket, each with the smallest document id that has it."""

    hashes: np.ndarray
    docs: np.ndarray
    buckets: int

    def __post_init__(self):
        order = np.argsort(self.hashes)
        hashes, docs = self.hashes[order], self.docs[order]
        new = np.ones(len(order), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        first = np.flatnonzero(new)
        self.values = hashes[first]
        self.least = np.minimum.reduceat(docs, first) if len(first) else docs
        self.several = np.maximum.reduceat(docs, first) > self.least if len(first) else new
        self.entry = np.empty(len(order), np.int64)
        self.entry[order] = np.cumsum(new) - 1
        bucket = (_mixed(self.values) % np.uint64(self.buckets)).astype(np.int64)
        self.order = np.argsort(bucket, kind="stable")
        self.limits = np.searchsorted(bucket[self.order], np.arange(self.buckets + 1))

    def lists(self, block: int, kind: int) -> Iterator[tuple]:
        for bucket in np.flatnonzero(np.diff(self.limits)).tolist():
            part = self.order[self.limits[bucket] : self.limits[bucket + 1]]
            if kind == FILED:  # half of each hash is enough to rule strings out
                yield bucket, block, kind, (self.values[part] >> np.uint64(8)).astype(np.uint32).tobytes(), None
            else:
                yield bucket, block, kind, self.values[part].tobytes(), self.least[part].tobytes()

    def marked(self, marks: dict[int, bytes]) -> np.ndarray:
        """The marks that came back, for each hash as it was given."""
        found = np.zeros(len(self.values), bool)
        for bucket, bits in marks.items():
            part = self.order[self.limits[bucket] : self.limits[bucket + 1]]
            found[part] = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(part)).astype(bool)
        return found[self.entry]

    def repeated(self, marks: dict[int, bytes]) -> np.ndarray:
        """For each hash as it was given, whether an earlier document has it."""
        return self.marked(marks) | (self.docs > self.least[self.entry])


def _compare_lists(table: pa.Table) -> pa.Table:
    """Marks the entries of one bucket's lists that another list has too or, if the lists name
    documents, that one with a smaller document id has."""
    found = []
    for kind in (CHUNKS, FILED, STRINGS):
        rows = table.filter(pa.compute.equal(table["kind"], kind)).to_pylist()
        if not rows:
            continue
        width = np.uint32 if kind == FILED else np.uint64
        parts = [np.frombuffer(r["hashes"], width) for r in rows]
        hashes = np.concatenate(parts)
        if kind == FILED:
            order = np.argsort(hashes)
            values = hashes[order]
            again = values[1:] == values[:-1]
            hit = np.r_[again, False] | np.r_[False, again]
        else:
            # in sorted order the previous smaller document, if any, comes first among equals
            docs = np.concatenate([np.frombuffer(r["docs"], np.int64) for r in rows])
            order = np.lexsort((docs, hashes))
            new = np.r_[True, hashes[order][1:] != hashes[order][:-1]][: len(order)]
            first = np.flatnonzero(new)[np.cumsum(new) - 1]
            hit = docs[order] > docs[order][first]
        marks = np.empty(len(order), bool)
        marks[order] = hit[: len(order)]
        ends = np.cumsum([len(p) for p in parts])
        for row, bits in zip(rows, np.split(marks, ends[:-1])):
            found.append((row["block"], row["bucket"], kind, np.packbits(bits).tobytes()))
    columns = list(zip(*found)) or [[]] * 4
    types = [pa.int64(), pa.int32(), pa.int32(), pa.binary()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["block", "bucket", "kind", "marks"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as blocks of compressed text."""
    for batch in batches:
        for part in text_slices(batch, 1):
            texts = [t or b"" for t in part.column(1).to_pylist()]
            columns = [
                [uuid.uuid4().int >> 65],
                [sum(map(len, texts))],
                [part.column(0).to_pylist()],
                [list(map(len, texts))],
                [zstandard.compress(b"".join(texts), 1)],
            ]
            types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            names = ["block", "size", "ids", "sizes", "packed"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _unpack(row: dict) -> Block:
    text = zstandard.decompress(row["packed"], max_output_size=max(row["size"], 1)) if row["size"] else b""
    ids = np.array(row["ids"], np.int64)
    return Block(ids, np.r_[0, np.cumsum(np.array(row["sizes"], np.int64))], np.frombuffer(text, np.uint8))


class Findings:
    """What the marks that came back so far say about a block."""

    def __init__(self, block: Block, marks: pa.Table, buckets: int):
        self.block, self.buckets = block, buckets
        self.marks: dict[int, dict[int, bytes]] = {CHUNKS: {}, FILED: {}, STRINGS: {}}
        for row in marks.to_pylist():
            self.marks[row["kind"]][row["bucket"]] = row["marks"]

    def chunks(self) -> Distinct:
        hashes, docs = self.block.chunks()
        return Distinct(hashes, self.block.ids[docs], self.buckets)

    @functools.cached_property
    def gone(self) -> np.ndarray:
        """Runs whose chunk an earlier document has."""
        return self.chunks().repeated(self.marks[CHUNKS])[self.block.chunk_of]

    def filed(self) -> Distinct:
        """The filing hashes of the other runs; what went has a first copy among these."""
        left = ~self.gone
        return Distinct(self.block.hashes[left], self.block.ids[self.block.docs[left]], self.buckets)

    def strings(self) -> tuple[np.ndarray, Distinct]:
        """Starts and hashes of the strings whose filing hash several documents have."""
        filed = self.filed()
        shared = filed.marked(self.marks[FILED]) | filed.several[filed.entry]
        starts, hashes, docs = self.block.strings(np.flatnonzero(~self.gone)[shared])
        return starts, Distinct(hashes, self.block.ids[docs], self.buckets)


def _lists(blocks: pa.Table, marks: pa.Table, kind: int, buckets: int) -> pa.Table:
    """The lists of one kind that blocks send out, given the marks of the kinds before it."""
    lists = []
    for row in blocks.to_pylist():
        findings = Findings(_unpack(row), marks, buckets)
        if kind == CHUNKS:
            found = findings.chunks()
        else:
            found = findings.filed() if kind == FILED else findings.strings()[1]
        lists += found.lists(row["block"], kind)
    types = [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
    columns = list(zip(*lists)) or [[]] * 5
    names = ["bucket", "block", "kind", "hashes", "docs"]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names)


def _remove(blocks: pa.Table, marks: pa.Table, buckets: int, keep_text: bool) -> pa.Table:
    """What is left of each document of a block."""
    found = []
    for row in blocks.to_pylist():
        block = _unpack(row)
        findings = Findings(block, marks, buckets)
        starts, strings = findings.strings()
        gone, repeated = findings.gone, starts[strings.repeated(findings.marks[STRINGS])]
        cover = np.zeros(len(block.text) + 1, np.int32)
        np.add.at(cover, np.r_[block.starts[gone], repeated], 1)
        np.add.at(cover, np.r_[block.stops[gone], repeated + 1] + LENGTH - 1, -1)
        removed = np.cumsum(cover[:-1]) > 0
        for i, id_ in enumerate(row["ids"]):
            span = slice(block.edges[i], block.edges[i + 1])
            mask = removed[span]
            kept = block.text[span][~mask].tobytes()
            spans = int(np.count_nonzero(mask[1:] & ~mask[:-1])) + int(mask[:1].sum())
            digest = hashlib.sha256(kept).hexdigest()
            found.append((id_, len(mask), int(mask.sum()), spans, digest, kept if keep_text else None))
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    return pa.table([pa.array(c, t) for c, t in zip(list(zip(*found)) or [[]] * 6, types)], names)


def remove_repeated_passages(
    documents: DataFrame, key: str = "doc_id", text: str = "text", keep_text: bool = True
) -> DataFrame:
    """What is left of every document: ``key``, sizes, a checksum and the bytes themselves.

    ``n_removed`` bytes in ``n_spans`` runs are gone of ``n_bytes``; ``kept`` are the others (null
    unless ``keep_text``), which may begin or end inside a character, and ``kept_sha256`` is their
    SHA-256. Strings are judged on the input, and matches never cross documents.

    A null text counts as empty. Texts under 50 bytes stay whole. Rows with equal keys do not
    repeat one another. A null key counts as larger than any other, so such rows lose what others
    have and take nothing from them.
    """
    last = np.iinfo(np.int64).max
    source = documents.select(
        F.coalesce(F.col(key).cast("long"), F.lit(last)).alias("id"), F.col(text).cast("binary").alias("text")
    )
    spark, table = documents.sparkSession, f"passage_blocks_{uuid.uuid4().hex}"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = source.mapInArrow(_pack, _BLOCKS).repartition(parts, "block")
    # bucketed, so that the text stays where it is while marks come to it three times
    packed.write.bucketBy(parts, "block").saveAsTable(table)
    blocks = spark.table(table)
    buckets = max(1, -(-(blocks.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES))

    def with_marks(marks: DataFrame, work, schema: str, **fixed) -> DataFrame:
        def run(rows: pa.Table, given: pa.Table) -> pa.Table:
            return work(rows, given, buckets=buckets, **fixed)

        return blocks.groupBy("block").cogroup(marks.groupBy("block")).applyInArrow(run, schema)

    marks = spark.createDataFrame([], _MARKS)
    for kind in (CHUNKS, FILED, STRINGS):
        lists = with_marks(marks, _lists, _LISTS, kind=kind)
        marks = marks.unionByName(stored(lists.groupBy("bucket").applyInArrow(_compare_lists, _MARKS)))
    done = stored(with_marks(marks, _remove, _RESULT, keep_text=keep_text))
    spark.sql(f"DROP TABLE {table}")
    return done.withColumn("id", F.when(F.col("id") != last, F.col("id"))).withColumnRenamed("id", key)
