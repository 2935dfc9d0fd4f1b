"""Exact search for the largest inner products, over a bit-sliced index.

The index holds blocks of vectors as integers. For each dimension it keeps the leading bits of all
numbers of a block as bitmaps, one for each bit, with one bit for each vector. Bitmaps of all
dimensions, shifted by the bits of the query, are added with bitwise operations, which scores the
whole block at once, in slices again. The best rows are then told from the highest slice down. What
the dropped bits can change is known, so only rows close to the last place are scored in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: vectors are searched as whole numbers of this part of one
SCALE = 256
#: components from this size on could exceed 64 bits in a score
LARGEST = 65536
#: vectors of an index block
BLOCK_ROWS = 1 << 15
#: queries that one task runs over a block; more of them read the block again
QUERY_ROWS = 1 << 14
#: leading bits of each number that are kept as bitmaps
SLICES = 6

_INDEX = "length int, block int, dimension int, lowest bigint, shift int, slices binary, numbers binary"
_FOUND = "query_id bigint, vec_id bigint, score bigint"


def _whole_numbers(column: pa.ChunkedArray) -> np.ndarray:
    """One row of whole numbers for each vector; all have the same length."""
    values = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks])
    return np.floor(SCALE * values.astype(np.float64)).astype(np.int64).reshape(len(column), -1)


def _bitmaps(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as bitmaps of 64-bit words; the last word is filled up with zeros."""
    padded = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), bool)
    padded[..., : bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)


def sliced(numbers: np.ndarray) -> tuple[np.ndarray, int, np.ndarray]:
    """Lowest number of each column, bits dropped, and bitmaps by column and kept bit."""
    lowest = numbers.min(axis=0)
    above = numbers - lowest
    shift = max(int(above.max()).bit_length() - SLICES, 0)
    kept = (above >> shift).T
    return lowest, shift, np.stack([_bitmaps((kept >> b) & 1 == 1) for b in range(SLICES)], axis=1)


def _index_block(key: tuple, rows: pa.Table) -> pa.Table:
    """One index row for each dimension of a block, and one with the ids."""
    numbers, ids = _whole_numbers(rows["vector"]), rows["id"].to_numpy()
    order = np.lexsort((*numbers.T[::-1], ids))
    order = order[np.r_[True, np.diff(ids[order]) != 0]]
    ids, numbers = ids[order], numbers[order]
    lowest, shift, slices = sliced(numbers)
    n = numbers.shape[1]
    length, block = (k.as_py() for k in key)
    columns = [
        pa.array([length] * (n + 1), pa.int32()),
        pa.array([block] * (n + 1), pa.int32()),
        pa.array(range(-1, n), pa.int32()),
        pa.array([0, *lowest.tolist()], pa.int64()),
        pa.array([shift] * (n + 1), pa.int32()),
        pa.array([b"", *(s.tobytes() for s in slices)], pa.binary()),
        pa.array([ids.tobytes(), *(c.astype(np.int32).tobytes() for c in numbers.T)], pa.binary()),
    ]
    return pa.table(columns, names=[c.split()[0] for c in _INDEX.split(", ")])


def added(stacks: list[np.ndarray]) -> list[np.ndarray]:
    """The sum of bitmaps, of which those in ``stacks[p]`` count 2**p for each row."""
    waiting = [[s] for s in stacks]
    total = []
    for place in range(10_000):
        if place >= len(waiting):
            return total
        rows = np.concatenate(waiting[place])
        carried = []
        while len(rows) > 1:
            m = max(len(rows) // 3, 1)
            a, b, c = rows[:m], rows[m : 2 * m], rows[2 * m : 3 * m]
            either = a ^ b
            if len(c):
                carried.append((a & b) | (either & c))
                either ^= c
            else:
                carried.append(a & b)
            rows = np.concatenate([either, rows[3 * m :]])
        if carried:
            waiting.extend([] for _ in range(place + 2 - len(waiting)))
            waiting[place + 1].extend(carried)
        total.append(rows[0] if len(rows) else np.zeros(rows.shape[1], np.uint64))
    raise OverflowError("sum of too many bitmaps")


def kth_largest(total: list[np.ndarray], rows: np.ndarray, k: int) -> int:
    """The ``k``-th largest sum among ``rows``, a bitmap of ``k`` rows or more."""
    value = 0
    for place in reversed(range(len(total))):
        high = rows & total[place]
        n = int(np.bitwise_count(high).sum())
        if n >= k:
            rows, value = high, value | 1 << place
        else:
            rows, k = rows & ~total[place], k - n
    return value


def at_least(total: list[np.ndarray], rows: np.ndarray, bound: int) -> np.ndarray:
    """Those of ``rows`` whose sum is ``bound`` or more, as a bitmap."""
    above = np.zeros_like(rows)
    for place in reversed(range(max(len(total), bound.bit_length()))):
        high = rows & total[place] if place < len(total) else np.zeros_like(rows)
        if bound >> place & 1:
            rows = high
        else:
            above |= high
            rows = rows & ~high
    return above | rows


class Block:
    """An index block, ready for queries."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("dimension")
        numbers = rows["numbers"].to_pylist()
        self.ids = np.frombuffer(numbers[0], np.int64)
        self.numbers = np.stack([np.frombuffer(n, np.int32) for n in numbers[1:]])
        self.shift = rows["shift"][0].as_py()
        plain = np.stack([np.frombuffer(s, np.uint64) for s in rows["slices"].to_pylist()[1:]])
        self.slices = np.concatenate([plain, ~plain])
        self.words = plain.shape[1] // SLICES
        self.slices = self.slices.reshape(-1, self.words)
        self.rows = _bitmaps(np.ones(len(self.ids), bool))

    def largest(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` rows with the largest inner products, bar the id ``own``."""
        rows = self.rows & ~_bitmaps(self.ids == own)
        if int(np.bitwise_count(rows).sum()) > k:
            rows = self._close_to_best(query, rows, k)
        found = np.flatnonzero(np.unpackbits(rows.view(np.uint8), bitorder="little"))
        scores = query @ self.numbers[:, found].astype(np.int64)
        best = np.lexsort((self.ids[found], -scores))[:k]
        return self.ids[found][best], scores[best]

    def _close_to_best(self, query: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
        """The rows that can be among the ``k`` best whatever the dropped bits are."""
        # a negative factor times a number is, up to a constant, its size times the complement
        size, start = np.abs(query), np.where(query < 0, len(query), 0) + np.arange(len(query))
        places = int(size.max()).bit_length()
        bits, dimensions = np.nonzero((size >> np.arange(places)[:, None]) & 1)
        slices = (start[dimensions] * SLICES)[:, None] + np.arange(SLICES)
        place = bits[:, None] + np.arange(SLICES)
        total = added([self.slices[slices[place == p]] for p in range(places + SLICES - 1)])
        unsure = int(size.sum()) * ((1 << self.shift) - 1) >> self.shift
        return at_least(total, rows, max(kth_largest(total, rows, k) - unsure, 0))


def _usable(vector: Column) -> Column:
    """Whether a vector has components, all of them numbers below the largest size."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))


def _blocks(vectors: DataFrame) -> DataFrame:
    """For each length of vectors, the number of blocks they fill."""
    return vectors.groupBy("length").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))


def _sized(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    return rows.where(F.col("id").isNotNull() & _usable(F.col("vector"))).withColumn("length", F.size("vector"))


def build_index(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The bit-sliced index of all ``vectors``, one row for each block and dimension.

    Left out are rows with a null key and vectors that are null or empty or have components that are
    null, not finite or 65,536 and more in size. Of rows that share a key, the one with the smallest
    numbers counts. The index can be written as a table and searched later.
    """
    rows = _sized(vectors, key, vector)
    placed = rows.join(_blocks(rows), "length").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    return placed.select("length", "block", "id", "vector").groupBy("length", "block").applyInArrow(_index_block, _INDEX)


def search_index(
    index: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best vectors for each query.

    The score is the inner product of the vectors as whole numbers, 256 for one, rounded down.
    Equal scores are ranked by the smaller id. A query meets vectors of its own length, but not the
    one with its own key. Queries are left out and told apart as vectors are in :func:`build_index`.
    """

    def run(key: tuple, blocks: pa.Table, asked: pa.Table) -> pa.Table:
        ids, best, scores = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        if len(blocks) and len(asked):
            block = Block(blocks)
            for own, numbers in zip(asked["id"].to_pylist(), _whole_numbers(asked["vector"])):
                found, score = block.largest(numbers, own, k)
                ids.append(np.full(len(found), own))
                best.append(found)
                scores.append(score)
        return pa.table([np.concatenate(c) for c in (ids, best, scores)], names=["query_id", "vec_id", "score"])

    asked = _sized(queries, key, vector).groupBy("id").agg(F.min(F.struct("length", "vector")).alias("q"))
    asked = asked.select("id", "q.*")
    parts = asked.groupBy("length").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("parts"))
    blocks = index.where("dimension < 0").select("length", F.col("block").alias("to"))
    sent = asked.join(parts, "length").join(blocks, "length")
    sent = sent.select("length", "to", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), "id", "vector")
    held = index.join(parts, "length").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    found = (
        held.drop("parts")
        .groupBy("length", "block", "part")
        .cogroup(sent.groupBy("length", "to", "part"))
        .applyInArrow(run, _FOUND)
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
