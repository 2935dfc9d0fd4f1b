"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set if it is set in more than half of the hashes of a text's
word shingles. Documents are linked if their fingerprints differ in few bits. Such pairs are
found by walking a binary trie of the fingerprints with itself: pairs of nodes are followed
together while the bits in which their paths differ stay within the bound.

Two fingerprints that differ in at most ``d`` of 64 bits agree in at least one of ``d + 1``
sections. So the trie is built once per section, with that section's bits moved to the top, and
walked only below the nodes where a whole section agrees. These subtrees are spread over the
cluster; a large one is cut into blocks that are walked in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.components import component_roots, local_roots
from shoplens.llm.frames import stored, with_text_results

BITS = 64
SEED = 42
#: fingerprints of one subtree that are walked as one block
BLOCK_PRINTS = 2048
#: fingerprints, and pairs of trie nodes, that a task holds at once
_HELD = 200_000
_SHINGLES_AT_ONCE = 100_000

_PRINT = T.StructType([T.StructField("fingerprint", T.LongType())])


def fingerprint(text: bytes, shingle: int) -> int:
    """The fingerprint of a UTF-8 text as an unsigned number.

    A-Z count as a-z and words end at ASCII white space. A text of fewer than ``shingle`` words
    is one shingle; one without words has the fingerprint 0.
    """
    words = text.lower().split()
    count = max(len(words) - shingle + 1, min(len(words), 1))
    votes = np.zeros(BITS, np.int64)
    for start in range(0, count, _SHINGLES_AT_ONCE):
        stop = min(start + _SHINGLES_AT_ONCE, count)
        columns = [words[start + i : stop + i] for i in range(min(shingle, len(words)))]
        hashes = [xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in zip(*columns)]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > count).tobytes(), "big")


def close_pairs(
    prints: np.ndarray, blocks: list[tuple[int, int, int, int]], depth: int, most: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``prints`` of all pairs that differ in at most ``most`` bits.

    ``blocks`` are (start, end, start, end) of two sorted runs of distinct fingerprints that
    agree in their first ``depth`` bits, or of the same run twice.
    """
    ones: dict[int, np.ndarray] = {}

    def middle(start: np.ndarray, end: np.ndarray, depth: int) -> np.ndarray:
        """Where the next bit turns from 0 to 1 within sorted runs."""
        if depth not in ones:
            bit = (prints >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
            ones[depth] = np.r_[0, np.cumsum(bit, dtype=np.int64)]
        return end - (ones[depth][end] - ones[depth][start])

    todo = [(depth, np.array(blocks, np.int64).reshape(-1, 4).T, np.zeros(len(blocks), np.int64))]
    while todo:
        depth, nodes, apart = todo.pop()
        if nodes.shape[1] > _HELD:
            half = nodes.shape[1] // 2
            todo += [(depth, nodes[:, half:], apart[half:]), (depth, nodes[:, :half], apart[:half])]
            continue
        a, b, c, d = nodes
        same = a == c
        single = (b - a == 1) & (d - c == 1)
        left, right = a[single & ~same], c[single & ~same]
        close = np.bitwise_count(prints[left] ^ prints[right]) <= most
        if close.any():
            yield left[close], right[close]
        (a, b, c, d), apart, same = nodes[:, ~single], apart[~single], same[~single]
        if not len(a):
            continue
        m, n = middle(a, b, depth), middle(c, d, depth)
        other = ~same
        below = np.concatenate(
            [
                [a, m, c, n],
                [m, b, n, d],
                [a, m, n, d],
                np.array([m, b, c, n])[:, other],
            ],
            axis=1,
        )
        apart = np.concatenate([apart, apart, apart + 1, apart[other] + 1])
        alive = (below[0] < below[1]) & (below[2] < below[3]) & (apart <= most)
        todo.append((depth + 1, below[:, alive], apart[alive]))


def _links(most: int):
    """Turns rows of fingerprint blocks into links that keep each task's components together."""
    shared = BITS // (most + 1)

    def flush(rows: list) -> pd.DataFrame:
        runs, blocks, at = [], [], 0
        for _, first, second in rows:
            spans = []
            for run in (first, second):
                if run is not None and len(run):
                    runs.append(run)
                    spans.append((at, at := at + len(run)))
            blocks.append((*spans[0], *spans[-1]))
        prints = np.concatenate(runs).astype(np.int64).view(np.uint64)
        turn = np.repeat([r[0] for r in rows for x in r[1:] if x is not None and len(x)], [*map(len, runs)])
        whole = (prints >> turn.astype(np.uint64)) | (
            prints << ((BITS - turn) % BITS).astype(np.uint64)
        )
        values, node = np.unique(whole, return_inverse=True)
        root = np.arange(len(values))
        for left, right in close_pairs(prints, blocks, shared, most):
            joined = local_roots(len(values), root[node[left]], root[node[right]])
            root = joined[root]
        moved = np.flatnonzero(root != np.arange(len(values)))
        return pd.DataFrame(
            {"a": values[moved].view(np.int64), "b": values[root[moved]].view(np.int64)}
        )

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, held = [], 0
        for frame in frames:
            for row in frame.itertuples(index=False):
                rows.append(row)
                held += len(row[1]) + (len(row[2]) if row[2] is not None else 0)
                if held > _HELD:
                    yield flush(rows)
                    rows, held = [], 0
        if rows:
            yield flush(rows)

    return run


def linked_fingerprints(prints: DataFrame, most: int) -> DataFrame:
    """Links (``a``, ``b``) whose components are those of all fingerprints ``most`` bits apart.

    ``prints`` has distinct values in ``fingerprint``.
    """
    width = BITS // (most + 1)
    value = F.col("fingerprint")
    turns = F.explode(F.array(*(F.lit(i * width) for i in range(most + 1))))
    turned = prints.select(value, turns.alias("turn")).select(
        "turn",
        F.expr("shiftleft(fingerprint, turn) | IF(turn = 0, 0L, shiftrightunsigned(fingerprint, 64 - turn))").alias("p"),
    )
    turned = turned.withColumn("top", F.shiftrightunsigned("p", BITS - width))
    tree = ["turn", "top"]
    large = turned.groupBy(*tree).count().where(F.col("count") > BLOCK_PRINTS)
    parts = F.ceil(F.coalesce("count", F.lit(1)) / BLOCK_PRINTS)
    placed = turned.join(large, tree, "left").select(
        *tree, "p", parts.alias("parts"), F.pmod(F.xxhash64("p"), parts).alias("part")
    )
    blocks = placed.groupBy(*tree, "parts", "part").agg(F.sort_array(F.collect_list("p")).alias("ps"))
    alone = blocks.where((F.col("parts") == 1) & (F.size("ps") > 1))
    cut = blocks.where("parts > 1")
    others = cut.select(*tree, F.col("part").alias("part2"), F.col("ps").alias("ps2"))
    pairs = cut.join(others, tree).where("part <= part2").repartition(*tree, "part", "part2")
    second = F.when(F.col("part") < F.col("part2"), F.col("ps2"))
    work = alone.select("turn", "ps", F.lit(None).cast("array<bigint>").alias("ps2")).unionByName(
        pairs.select("turn", "ps", second.alias("ps2"))
    )
    return work.mapInPandas(_links(most), "a bigint, b bigint")


def near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, most: int = 3
) -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    ``component_id`` is the smallest key that can be reached over links of at most ``most``
    differing bits. A null text counts as empty; texts without words share the fingerprint 0.
    Rows with a null key take part, and a group of only such rows has a null component.
    Documents with equal fingerprints are one node, so copies cost nothing extra.
    """

    def start():
        def work(texts):
            prints = np.array([fingerprint(t or b"", shingle) for t in texts], np.uint64)
            return [prints.view(np.int64)]

        return work

    source = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    printed = with_text_results(source, "text", "of", _PRINT, start, keep_text=False)
    printed = stored(printed.select("id", "of.fingerprint"))
    nodes = stored(printed.groupBy("fingerprint").agg(F.min("id").alias("first")))
    roots = component_roots(linked_fingerprints(nodes.select("fingerprint"), most))
    linked = roots.join(nodes, roots["node"] == nodes["fingerprint"]).select("node", "root", "first")
    firsts = linked.groupBy("root").agg(F.min("first").alias("component"))
    groups = linked.select("node", "root").join(firsts, "root").select(F.col("node").alias("fingerprint"), "component")
    known = nodes.join(groups, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id")
    )
    return printed.join(known, "fingerprint").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
