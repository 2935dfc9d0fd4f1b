"""Near-duplicate embeddings, found with an inverted multi-index.

Each half of the unit vectors has its own codebook; the pairs of codewords form a grid of cells,
and every vector lies in the cell of its two nearest codewords. From a vector the cells are
visited from near to far, until the wanted share of its links is reached. How far that is gets
measured: a sample of vectors is compared with all others. Vectors of visited cells are then
compared in full, so no link is false.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import component_roots, local_roots
from shoplens.llm.frames import stored

#: vectors that the codebooks are fitted on, chosen by a hash of their ids
CODEBOOK_ROWS = 20_000
#: codewords of each half at most; enough for 268 million vectors of one label in cells of one
#: block each, and cells of more vectors are cut into several blocks
MAX_CODEWORDS = 512
#: vectors of a cell that are compared as one block
BLOCK_VECTORS = 1024
#: share of the links of a vector that the visited cells hold, on average
TARGET_RECALL = 0.999
#: vectors that are compared with all others to measure how far to go
PROBES = 2000
#: probes that must have links; with fewer, made-up partners at the least cosine are measured
LINKED_PROBES = 30
#: steps in which the distance to go is measured
STEPS = 256


def fit_codebook(halves: np.ndarray, size: int) -> np.ndarray:
    """``size`` centres of the given rows, by k-means from evenly spread rows."""
    centres = halves[np.linspace(0, len(halves) - 1, size).astype(int)].copy()
    for _ in range(12):
        nearest = _distances(halves, centres).argmin(axis=1)
        for k in range(size):
            if (nearest == k).any():
                centres[k] = halves[nearest == k].mean(axis=0)
    return centres


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of each row to each centre."""
    return np.maximum(
        (rows**2).sum(axis=1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(axis=1), 0
    )


def codeword_bounds(halves: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest codeword, and how near (squared) vectors of any codeword can be.

    Vectors of another codeword lie beyond the plane halfway between the two codewords, so the
    distance to that plane is a lower bound.
    """
    distances = _distances(halves, codebook)
    own = distances.argmin(axis=1)
    apart = np.sqrt(_distances(codebook, codebook))[own]
    beyond = distances - distances[np.arange(len(own)), own][:, None]
    # rounding may put a vector on the wrong side of a plane by a hair
    bound = np.where(apart > 0, beyond / np.maximum(2 * apart, 1e-12) - 1e-6, 0)
    return own, np.maximum(bound, 0) ** 2


def visited_cells(first: np.ndarray, second: np.ndarray, reach: float) -> np.ndarray:
    """Cells of the grid in the order of their bounds, as far as the sum is within ``reach``."""
    rows, columns = np.flatnonzero(first <= reach), np.flatnonzero(second <= reach)
    sums = (first[rows][:, None] + second[columns]).ravel()
    cells = (rows[:, None] * len(second) + columns).ravel()
    order = np.argsort(sums, kind="stable")
    return cells[order[: np.searchsorted(sums[order], reach, side="right")]]


def _needed_steps(probes: pd.DataFrame, codebooks: tuple[np.ndarray, np.ndarray], least: float):
    """Counts the links of each probe by the steps needed to visit the other vector's cell."""
    split = codebooks[0].shape[1]
    sought = _unit_vectors(probes["vector"])
    labels, ids = probes["label"].to_numpy(), probes["id"].to_numpy()
    bounds = codeword_bounds(sought[:, :split], codebooks[0])[1], codeword_bounds(sought[:, split:], codebooks[1])[1]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(len(probes) * (STEPS + 1), np.int64)
        for frame in frames:
            for start in range(0, len(frame), BLOCK_VECTORS):
                part = frame.iloc[start : start + BLOCK_VECTORS]
                unit = _unit_vectors(part["vector"])
                linked = (sought @ unit.T >= least) & (labels[:, None] == part["label"].to_numpy())
                probe, other = np.nonzero(linked & (ids[:, None] != part["id"].to_numpy()))
                first = _distances(unit[:, :split], codebooks[0]).argmin(axis=1)
                second = _distances(unit[:, split:], codebooks[1]).argmin(axis=1)
                steps = _steps(bounds[0][probe, first[other]] + bounds[1][probe, second[other]], least)
                counts += np.bincount(probe * (STEPS + 1) + steps, minlength=len(counts))
        some = np.flatnonzero(counts)
        yield pd.DataFrame({"probe": some // (STEPS + 1), "step": some % (STEPS + 1), "links": counts[some]})

    return run


def _unit_vectors(vectors: pd.Series) -> np.ndarray:
    unit = np.stack(vectors.to_numpy()).astype(float)
    return unit / np.linalg.norm(unit, axis=1, keepdims=True)


def full_reach(least: float) -> float:
    """The squared distance of unit vectors whose cosine is ``least``: no link lies beyond it."""
    return 2 - 2 * least + 1e-6


def _steps(bound: np.ndarray, least: float) -> np.ndarray:
    """Step at which a cell with the given bound is visited; the first steps are the finest."""
    return np.ceil(np.sqrt(np.minimum(bound / full_reach(least), 1)) * STEPS).astype(int)


def planted_steps(unit: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray], least: float) -> np.ndarray:
    """Steps needed from each vector to a partner made up at cosine ``least`` in a random direction."""
    aside = np.random.default_rng(0).normal(size=unit.shape)
    aside -= (aside * unit).sum(axis=1, keepdims=True) * unit
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    partner = least * unit + np.sqrt(max(1 - least**2, 0)) * aside
    split, bound = codebooks[0].shape[1], 0
    for half, codebook in zip((slice(None, split), slice(split, None)), codebooks):
        own = _distances(partner[:, half], codebook).argmin(axis=1)
        bound = bound + codeword_bounds(unit[:, half], codebook)[1][np.arange(len(unit)), own]
    return _steps(bound, least)


def measured_reach(
    points: DataFrame,
    probes: pd.DataFrame,
    codebooks: tuple[np.ndarray, np.ndarray],
    least: float,
    recall: float,
) -> float:
    """How far to visit cells so that vectors find the share ``recall`` of their links on average.

    Every probe counts alike, whether it has one link or a million.
    """
    if recall >= 1:
        return full_reach(least)
    schema = "probe long, step long, links long"
    counted = points.select("label", "id", "vector").mapInPandas(_needed_steps(probes, codebooks, least), schema)
    rows = counted.groupBy("probe", "step").agg(F.sum("links").alias("links")).toPandas()
    links = np.zeros((len(probes), STEPS + 1))
    links[rows["probe"], rows["step"]] = rows["links"]
    links = links[links.sum(axis=1) > 0]
    if len(links) < LINKED_PROBES:
        planted = planted_steps(_unit_vectors(probes["vector"]), codebooks, least)
        links = np.bincount(planted, minlength=STEPS + 1)[None, :]
    found = (links.cumsum(axis=1) / links.sum(axis=1, keepdims=True)).mean(axis=0)
    return full_reach(least) * (np.argmax(found >= recall - 1e-12) / STEPS) ** 2


def _place(codebooks: tuple[np.ndarray, np.ndarray], reach: float):
    """Adds to each vector its unit vector, its cell and the cells to visit.

    Of two cells only the vectors of the later one visit the other, so no pair is met twice.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if frame.empty:
                continue
            unit = _unit_vectors(frame["vector"])
            split = codebooks[0].shape[1]
            own1, bound1 = codeword_bounds(unit[:, :split], codebooks[0])
            own2, bound2 = codeword_bounds(unit[:, split:], codebooks[1])
            frame["vector"] = list(unit)
            frame["cell"] = own1 * len(codebooks[1]) + own2
            visits = (visited_cells(a, b, reach) for a, b in zip(bound1, bound2))
            frame["visits"] = [cells[cells <= own] for cells, own in zip(visits, frame["cell"])]
            yield frame

    return run


def _compare(least: float):
    """Counts links of a block's vectors among each other and with visitors, and ties linked ones together."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["visitor", "id"], ignore_index=True)
        split = int((~frame["visitor"]).sum())
        unit = np.stack(frame["vector"].to_numpy())
        ids, copies = frame["id"].to_numpy(), frame["copies"].to_numpy()
        linked = np.triu(unit[:split] @ unit.T >= least, 1)
        if frame["slice"][0] > 0:
            linked[:, :split] = False
        links = copies[:split] @ linked
        links[:split] += linked @ copies
        root = local_roots(len(frame), *np.nonzero(linked))
        some = links > 0
        return pd.DataFrame({"a": ids[some], "b": ids[root[some]], "links": links[some]})

    return run


def link_embeddings(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    least: float = 0.93,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Two vectors of the same label are linked if their cosine is ``least`` or more. ``n_links``
    counts the other vectors linked directly, ``component_id`` is the smallest key that can be
    reached over links, and ``kept`` marks that one vector of each group.

    ``recall`` is the share of its links that a vector finds, on average over all vectors; with 1
    none is missed, but then most of a label is compared with most of it.

    Linked with nothing are: null, empty and zero vectors, vectors with null or non-finite
    components, and rows with a null key or label. Vectors of different length are never
    linked. Repeated rows count once; vectors that share a key count as one in a group. Equal
    vectors are compared once, whatever their number.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    usable = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    long = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")) > 0
    usable = usable & long
    valid = rows.dropna().where(usable).distinct()
    points = stored(valid.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    shapes = points.groupBy(F.size("vector").alias("length")).agg(F.count("*")).collect()

    found = None
    for length, _ in sorted(shapes):
        some = _links_of_length(points.where(F.size("vector") == length), length, least, recall)
        found = some if found is None else found.unionByName(some)
    if found is None:
        found = rows.sparkSession.createDataFrame([], "a bigint, b bigint, links bigint")
    found = stored(found)

    roots = component_roots(found.select("a", "b"))
    direct = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    grouped = points.join(direct, "id", "left").join(roots, F.col("id") == F.col("node"), "left")
    grouped = grouped.select(
        "label",
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("root", "id").alias("component"),
    )
    component = F.coalesce("component", "id")
    return rows.join(grouped, ["label", "vector"], "left").select(
        F.col("id").alias(key),
        F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def _links_of_length(points: DataFrame, length: int, least: float, recall: float) -> DataFrame:
    """Links among distinct vectors of one length: ``a``, a linked ``b`` and a count for ``a``."""
    largest = points.groupBy("label").count().agg(F.max("count")).first()[0]
    size = int(np.clip(np.ceil(np.sqrt(largest / BLOCK_VECTORS)), 1, MAX_CODEWORDS))
    sample = points.orderBy(F.xxhash64("id"), "id").limit(CODEBOOK_ROWS)
    sample = sample.select("label", "id", "vector").toPandas()
    unit = _unit_vectors(sample["vector"])
    size = min(size, len(unit))
    halves = unit[:, : length // 2], unit[:, length // 2 :]
    codebooks = fit_codebook(halves[0], size), fit_codebook(halves[1], size)

    # a single cell needs no measuring
    reach = measured_reach(points, sample.head(PROBES), codebooks, least, recall) if size > 1 else 0
    schema = "label int, id bigint, copies bigint, vector array<double>, cell bigint, visits array<bigint>"
    schema = schema.replace("label int", f"label {points.schema['label'].dataType.simpleString()}")
    placed = points.select("label", "id", "copies", "vector").mapInPandas(_place(codebooks, reach), schema)
    placed = stored(placed)
    cells = stored(placed.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("parts")))
    placed = placed.join(cells, ["label", "cell"]).withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    placed = placed.drop("parts")

    # a vector visits the earlier blocks of its own cell, and all blocks of the other cells
    to = cells.select("label", F.col("cell").alias("to"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("to_part"))
    visitors = placed.withColumn("to", F.explode("visits")).drop("visits").join(to, ["label", "to"])
    visitors = visitors.where(F.struct("to", "to_part") < F.struct("cell", "part")).drop("cell", "part")
    visitors = visitors.withColumnsRenamed({"to": "cell", "to_part": "part"})
    block = ["label", "cell", "part"]
    slices = stored(visitors.groupBy(*block).agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("slices")))

    visitors = visitors.join(slices, block).withColumn("slice", F.pmod(F.xxhash64("id", F.lit("visitor")), "slices"))
    last = F.coalesce(F.col("slices"), F.lit(1)) - 1
    hosts = placed.drop("visits").join(slices, block, "left").withColumn("slice", F.explode(F.sequence(F.lit(0), last)))
    both = hosts.withColumn("visitor", F.lit(False)).unionByName(visitors.withColumn("visitor", F.lit(True)))
    groups = both.drop("slices").groupBy(*block, "slice")
    return groups.applyInPandas(_compare(least), "a bigint, b bigint, links bigint")
