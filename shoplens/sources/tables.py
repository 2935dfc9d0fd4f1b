"""The four raw shop tables: declared schemas, checked reads and a load report.

Each table is read from ``<location>/<name>.parquet`` (one file or a folder of part files) or
``<location>/<name>``. The declared schema is authoritative: a missing column, or one whose
stored type cannot be read as the declared type, stops the job with an error naming the table
and column. Extra stored columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


_SIMPLE_TYPES = {
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
    "TIMESTAMP": T.TimestampType(),
}


def _schema(columns: str) -> T.StructType:
    """A nullable schema from ``"name TYPE, name TYPE, ..."`` with the simple types above."""
    fields = []
    for part in columns.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[kind.upper()], True))
    return T.StructType(fields)


#: Declared schemas of the raw tables. Timestamps are instants (UTC); money is double.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "order_items": _schema(
        "id BIGINT, order_id BIGINT, user_id BIGINT, product_id BIGINT, "
        "inventory_item_id BIGINT, status STRING, created_at TIMESTAMP, "
        "shipped_at TIMESTAMP, delivered_at TIMESTAMP, returned_at TIMESTAMP, "
        "sale_price DOUBLE"
    ),
    "products": _schema(
        "id BIGINT, cost DOUBLE, category STRING, name STRING, brand STRING, "
        "retail_price DOUBLE, department STRING, sku STRING, distribution_center_id BIGINT"
    ),
    "shop_users": _schema(
        "id BIGINT, first_name STRING, last_name STRING, email STRING, age BIGINT, "
        "gender STRING, state STRING, city STRING, street_address STRING, "
        "postal_code STRING, country STRING, latitude DOUBLE, longitude DOUBLE, "
        "traffic_source STRING, created_at TIMESTAMP"
    ),
    "web_events": _schema(
        "id BIGINT, user_id BIGINT, sequence_number BIGINT, session_id STRING, "
        "created_at TIMESTAMP, received_at TIMESTAMP, ip_address STRING, city STRING, "
        "state STRING, postal_code STRING, browser STRING, traffic_source STRING, "
        "uri STRING, event_type STRING"
    ),
}

SOURCE_TABLES = tuple(SOURCE_SCHEMAS)

# Stored types that read losslessly as a declared type.
_WIDENINGS = {
    T.LongType(): (T.IntegerType(), T.ShortType(), T.ByteType()),
    T.DoubleType(): (T.FloatType(), T.IntegerType(), T.LongType()),
    T.TimestampType(): (T.TimestampNTZType(),),
}


class SourceSchemaError(ValueError):
    """A source table lacks a declared column or stores it with an unreadable type."""


def _stored_schema(spark: SparkSession, location: str, name: str) -> tuple[str, T.StructType]:
    base = location.rstrip("/")
    for path in (f"{base}/{name}.parquet", f"{base}/{name}"):
        try:
            return path, spark.read.parquet(path).schema
        except AnalysisException:
            continue
    raise FileNotFoundError(f"table {name!r} not found under {location!r}")


def table_path(spark: SparkSession, location: str, name: str) -> str:
    """Resolve where table ``name`` is stored below ``location``."""
    return _stored_schema(spark, location, name)[0]


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> list[str]:
    """Return the declared columns that need a cast; raise on missing or unreadable ones."""
    stored_types = {f.name: f.dataType for f in stored.fields}
    casts = []
    for field in declared.fields:
        if field.name not in stored_types:
            raise SourceSchemaError(f"table {name}: column {field.name} is missing")
        have = stored_types[field.name]
        if have == field.dataType:
            continue
        if have in _WIDENINGS.get(field.dataType, ()):
            casts.append(field.name)
            continue
        raise SourceSchemaError(
            f"table {name}: column {field.name} is stored as {have.simpleString()}, "
            f"declared {field.dataType.simpleString()}"
        )
    return casts


# Checked tables per session: (application id, location, name) -> (path, columns to cast).
# Reading a stored schema costs a footer read, so each table is checked once per session.
_CHECKED: dict[tuple[str, str, str], tuple[str, tuple[str, ...]]] = {}


def read_source(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (after checking the stored one)."""
    declared = SOURCE_SCHEMAS[name]
    key = (spark.sparkContext.applicationId, location, name)
    if key not in _CHECKED:
        path, stored = _stored_schema(spark, location, name)
        _CHECKED[key] = (path, tuple(check_schema(name, stored, declared)))
    path, casts = _CHECKED[key]
    if not casts:
        return spark.read.schema(declared).parquet(path)
    raw = spark.read.parquet(path)
    zone = spark.conf.get("spark.sql.session.timeZone")
    return raw.select(
        [
            _as_declared(f, raw.schema[f.name].dataType, zone) if f.name in casts else F.col(f.name)
            for f in declared.fields
        ]
    )


def _as_declared(field: T.StructField, stored: T.DataType, zone: str) -> Column:
    """A stored column in its declared type; times without a zone are UTC in any session."""
    value = F.col(field.name).cast(field.dataType)
    if isinstance(stored, T.TimestampNTZType):
        value = F.convert_timezone(F.lit("UTC"), F.lit(zone), F.col(field.name)).cast(field.dataType)
    return value.alias(field.name)


@dataclass(frozen=True)
class ShopSources:
    """The four raw tables of one shop snapshot."""

    order_items: DataFrame
    products: DataFrame
    shop_users: DataFrame
    web_events: DataFrame


def load_sources(spark: SparkSession, location: str) -> ShopSources:
    """Read all four raw tables with declared schemas."""
    return ShopSources(*(read_source(spark, location, name) for name in SOURCE_TABLES))


def source_table_report(spark: SparkSession, location: str) -> DataFrame:
    """One row per raw table: stored rows and rows after counting exact repeats once.

    Every table's stored schema is checked again here, whatever was checked before.
    ``distinct_rows`` compares whole rows (nulls equal), so it needs no promise about keys.
    Each table is one aggregation; the four one-row results are unioned.
    """
    parts = []
    for name in SOURCE_TABLES:
        _CHECKED.pop((spark.sparkContext.applicationId, location, name), None)
        df = read_source(spark, location, name)
        whole_row = F.struct(*[F.col(c) for c in df.columns])
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("total_rows"),
                F.count_distinct(whole_row).alias("distinct_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                F.col("total_rows").cast("bigint"),
                F.col("distinct_rows").cast("bigint"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
