"""Shared plumbing: reading tables, storing intermediate results, running Python over texts."""

from __future__ import annotations

import contextlib
import functools
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

import shoplens
from shoplens.session import checkpoint_dir

#: UTF-8 bytes of text that a task works on at once; one longer text is worked on alone.
SLICE_BYTES = 4 << 20


@functools.lru_cache(maxsize=1)
def _share_package(application: str) -> None:
    """Sends this package to the Python workers of the running application, once."""
    package = Path(shoplens.__file__).parent
    if package.is_dir():
        archive = f"{tempfile.mkdtemp()}/{package.name}"
        path = shutil.make_archive(archive, "zip", package.parent, package.name)
        SparkSession.active().sparkContext.addPyFile(path)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    _share_package(spark.sparkContext.applicationId)
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def stored(frame: DataFrame) -> DataFrame:
    """``frame`` written once to the session's shared checkpoint folder and read back.

    Later stages read the files, so a lost executor costs no recomputation of what went before.
    The files stay until the checkpoint folder is cleaned.
    """
    return _written(frame, f"{checkpoint_dir(frame.sparkSession)}/{uuid.uuid4().hex}")


#: whether a query's shuffle files are deleted as soon as it has ended
_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _written(frame: DataFrame, path: str) -> DataFrame:
    """``frame`` written to ``path`` and read back; its shuffles are not needed after that."""
    conf = frame.sparkSession.conf
    before = conf.get(_CLEANUP_CONF, "false")
    conf.set(_CLEANUP_CONF, "true")
    try:
        frame.write.parquet(path)
    finally:
        conf.set(_CLEANUP_CONF, before)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextlib.contextmanager
def passing_storage(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function like :func:`stored` whose files are deleted when the block ends.

    What is needed later must be stored outside before that.
    """
    folder = f"{checkpoint_dir(spark)}/{uuid.uuid4().hex}"
    try:
        yield lambda frame: _written(frame, f"{folder}/{uuid.uuid4().hex}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


#: characters of a table's texts that are held by the driver and sent to the executors at once
BLOCK_CHARS = 8_000_000


def text_blocks(table: DataFrame, key: str, text: str) -> Iterator[list[tuple[int, str]]]:
    """Distinct keys and texts in blocks of at most ``BLOCK_CHARS`` characters, or of one longer text.

    Rows without a key or text are left out. An empty table gives one empty block.
    """
    block, size = [], 0
    rows = table.select(F.col(key).cast("long").alias("i"), F.col(text).alias("t")).dropna()
    for row in rows.distinct().toLocalIterator():
        if block and size + len(row["t"]) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((row["i"], row["t"]))
        size += len(row["t"])
    yield block


#: rows of a few numbers each that may be copied to every executor, some tens of megabytes
BROADCAST_ROWS = 500_000


def small_side(frame: DataFrame, rows: int) -> DataFrame:
    """``frame`` marked for a broadcast join if its ``rows`` are few; otherwise as it is."""
    return F.broadcast(frame) if rows <= BROADCAST_ROWS else frame


def unused_name(frame: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``frame`` has that name."""
    taken = {c.lower() for c in frame.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def text_slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Consecutive row ranges of ``batch`` holding about ``SLICE_BYTES`` of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    part = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64) // SLICE_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def with_text_results(
    frame: DataFrame,
    text: str,
    into: str,
    fields: T.StructType,
    start: Callable[[], Callable[..., Sequence[Sequence]]],
    keep_text: bool = True,
    also: Sequence[Column] = (),
) -> DataFrame:
    """``frame`` plus a struct column ``into`` computed in Python from each whole text.

    ``start`` is called once per task and returns the function that turns a list of UTF-8 texts
    (or None), and a list for each of the expressions ``also``, into one sequence of values per
    field. No row is shuffled. A column that is named as ``into`` is replaced.
    """
    kept = [c for c in frame.columns if c.lower() != into.lower() and (keep_text or c != text)]
    source = frame.select(
        F.col(f"`{text}`").cast("binary").alias("t"),
        *(column.alias(f"a{i}") for i, column in enumerate(also)),
        *(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)),
    )
    inputs = 1 + len(also)
    carried = source.schema[inputs:]
    schema = T.StructType(
        [*carried, *(T.StructField(f"r{i}", f.dataType) for i, f in enumerate(fields))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        work = start()
        types = [to_arrow_type(f.dataType) for f in fields]
        for batch in batches:
            for part in text_slices(batch, 0):
                results = work(*(column.to_pylist() for column in part.columns[:inputs]))
                arrays = [pa.array(r, type=t) for r, t in zip(results, types)]
                yield pa.RecordBatch.from_arrays([*part.columns[inputs:], *arrays], names=schema.names)

    done = source.mapInArrow(run, schema)
    return done.select(
        *(F.col(f"c{i}").alias(c) for i, c in enumerate(kept)),
        F.struct(*(F.col(f"r{i}").alias(f.name) for i, f in enumerate(fields))).alias(into),
    )
