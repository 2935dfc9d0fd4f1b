"""Marts kept current while raw rows arrive as a stream.

Every count in these marts is a count of distinct things (buyer-months, country buyers,
sessions reaching a step), so each is computed as a streaming de-duplication followed by a
running count: repeats and retries change nothing, and late rows count whenever they arrive
because no watermark ever drops state. Revenue needs each line once, so lines are
de-duplicated by id before their prices are summed. Each job reads its source once: a row is
expanded into one keyed row per count it can add to, and one de-duplication covers them all. Results are written in complete mode
through ``foreachBatch``, replacing the output mart on each batch, which makes a replayed
batch harmless; the checkpoint keeps source progress and de-duplication state, so a restart
neither loses nor double counts rows.

One buyer and one crawler session each hold about a tenth of the rows, and streaming
de-duplication shuffles every row by its key. So repeated keys are dropped within each task
first (:func:`_combined`), and such a key reaches its task once for some thousand rows.

De-duplication state grows with the distinct keys (line ids, buyer-months, sessions); on a
cluster use a disk-backed state store (RocksDB) for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.dates import utc_month
from shoplens.operators.funnel import FUNNEL_STEPS, with_funnel_rates
from shoplens.operators.staging import is_valid_status
from shoplens.session import shop_path
from shoplens.sources.marts import read_mart, write_mart
from shoplens.sources.tables import SOURCE_SCHEMAS, read_source, table_path


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read raw table ``name`` as a stream of its files, with the declared schema."""
    path = table_path(spark, location, name)
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, file_name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", file_name).parquet(folder)


def _valid_lines_stream(spark: SparkSession, location: str) -> DataFrame:
    """Valid order lines from the stream, joined to the static product and user tables."""
    lines = read_stream(spark, location, "order_items").where(is_valid_status(F.col("status")))
    products = read_source(spark, location, "products").select(F.col("id").alias("p_id"))
    users = read_source(spark, location, "shop_users").select(
        F.col("id").alias("u_id"), "country"
    )
    return lines.join(products, F.col("product_id") == F.col("p_id")).join(
        users, F.col("user_id") == F.col("u_id")
    )


def _combined(rows: DataFrame) -> DataFrame:
    """``rows`` without those that repeat another one close by in the same task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names).aggregate([]).to_batches()

    return rows.mapInArrow(run, rows.schema)


def _paths(spark: SparkSession, location: str, name: str, output: str | None,
           checkpoint: str | None) -> tuple[str, str]:
    output = output or shop_path(spark, location, "live_marts", name)
    checkpoint = checkpoint or shop_path(spark, location, "live_marts", "_checkpoints", name)
    return output, checkpoint


def _start(result: DataFrame, output: str, checkpoint: str, finish, until_caught_up: bool,
           name: str) -> StreamingQuery:
    def replace_mart(batch: DataFrame, batch_id: int) -> None:
        write_mart(finish(batch), output)

    writer = (
        result.writeStream.outputMode("complete")
        .queryName(f"{name}_{abs(hash(output)) % 10**8}")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(replace_mart)
    )
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_monthly_active_users(
    spark: SparkSession, location: str, output: str | None = None,
    checkpoint: str | None = None, until_caught_up: bool = True,
) -> StreamingQuery:
    """Start the stream keeping distinct buyers per month in ``output``."""
    output, checkpoint = _paths(spark, location, "monthly_active_users", output, checkpoint)
    pairs = _valid_lines_stream(spark, location).select(
        utc_month("created_at").alias("month"), "user_id"
    )
    first_seen = _combined(pairs).dropDuplicates(["month", "user_id"])
    counts = first_seen.groupBy("month").agg(F.count(F.lit(1)).alias("active_users"))
    return _start(counts, output, checkpoint, lambda b: b, until_caught_up,
                  "monthly_active_users")


def start_country_gmv(
    spark: SparkSession, location: str, output: str | None = None,
    checkpoint: str | None = None, until_caught_up: bool = True,
) -> StreamingQuery:
    """Start the stream keeping buyers and revenue per raw country in ``output``.

    Each valid line becomes two keyed rows: its revenue (keyed by line id) and its buyer
    (keyed by country and buyer). One de-duplication on the key drops repeated lines and
    already-counted buyers; the running aggregate sums both.
    """
    output, checkpoint = _paths(spark, location, "country_distribution", output, checkpoint)
    lines = _valid_lines_stream(spark, location)
    keyed = lines.select(
        "country",
        F.inline(
            F.array(
                F.struct(
                    F.lit("line").alias("kind"),
                    F.col("id").alias("line_id"),
                    F.lit(None).cast("bigint").alias("buyer"),
                    F.col("sale_price").alias("gmv"),
                ),
                F.struct(
                    F.lit("buyer").alias("kind"),
                    F.lit(None).cast("bigint").alias("line_id"),
                    F.col("user_id").alias("buyer"),
                    F.lit(0.0).alias("gmv"),
                ),
            )
        ),
    )
    first_seen = _combined(keyed).dropDuplicates(["kind", "line_id", "country", "buyer"])
    totals = first_seen.groupBy("country").agg(
        F.count_if(F.col("kind") == "buyer").cast("bigint").alias("users"),
        F.sum(F.when(F.col("kind") == "line", F.col("gmv"))).cast("double").alias("gmv"),
    )
    return _start(totals, output, checkpoint, lambda b: b, until_caught_up,
                  "country_distribution")


def start_purchase_funnel(
    spark: SparkSession, location: str, output: str | None = None,
    checkpoint: str | None = None, until_caught_up: bool = True,
) -> StreamingQuery:
    """Start the stream keeping the purchase funnel per traffic source and browser.

    Each event marks its visit (session, source, browser) as seen and, when its type is a
    funnel step, as reaching that step. One de-duplication on (visit, mark) keeps each mark
    once; the running aggregate counts marks per source and browser.
    """
    output, checkpoint = _paths(spark, location, "purchase_funnel", output, checkpoint)
    events = read_stream(spark, location, "web_events")
    step_mark = None
    for flag, event in FUNNEL_STEPS:
        mark = F.when(F.col("event_type") == F.lit(event), F.lit(f"sessions_{flag}"))
        step_mark = mark if step_mark is None else step_mark.when(
            F.col("event_type") == F.lit(event), F.lit(f"sessions_{flag}")
        )
    marks = events.select(
        "session_id",
        "traffic_source",
        "browser",
        F.explode(F.array(F.lit("sessions"), step_mark)).alias("mark"),
    ).where(F.col("mark").isNotNull())
    first_seen = _combined(marks).dropDuplicates(["session_id", "traffic_source", "browser", "mark"])
    count_cols = ["sessions"] + [f"sessions_{flag}" for flag, _ in FUNNEL_STEPS]
    counts = first_seen.groupBy("traffic_source", "browser").agg(
        *[F.count_if(F.col("mark") == c).alias(c) for c in count_cols]
    )
    return _start(
        counts, output, checkpoint,
        lambda b: with_funnel_rates(b, ["traffic_source", "browser"]),
        until_caught_up, "purchase_funnel",
    )


def _run(query: StreamingQuery, spark: SparkSession, output: str) -> DataFrame:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_mart(spark, output)


def stream_monthly_active_users(spark: SparkSession, location: str, output: str | None = None,
                                checkpoint: str | None = None) -> DataFrame:
    """Bring the live monthly-active-users mart up to date with all arrived lines."""
    output, checkpoint = _paths(spark, location, "monthly_active_users", output, checkpoint)
    return _run(start_monthly_active_users(spark, location, output, checkpoint), spark, output)


def stream_country_gmv(spark: SparkSession, location: str, output: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Bring the live country distribution mart up to date with all arrived lines."""
    output, checkpoint = _paths(spark, location, "country_distribution", output, checkpoint)
    return _run(start_country_gmv(spark, location, output, checkpoint), spark, output)


def stream_purchase_funnel(spark: SparkSession, location: str, output: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Bring the live purchase funnel mart up to date with all arrived events."""
    output, checkpoint = _paths(spark, location, "purchase_funnel", output, checkpoint)
    return _run(start_purchase_funnel(spark, location, output, checkpoint), spark, output)
