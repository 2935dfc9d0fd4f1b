"""Reading the raw tables and writing marts, reports and models."""

from shoplens.sources.files import export_csv, load_model, read_csv, save_model
from shoplens.sources.marts import MART_NAMES, mart_target, read_mart, write_mart
from shoplens.sources.tables import (
    SOURCE_SCHEMAS,
    SOURCE_TABLES,
    ShopSources,
    SourceSchemaError,
    load_sources,
    read_source,
    source_table_report,
)

__all__ = [
    "MART_NAMES",
    "SOURCE_SCHEMAS",
    "SOURCE_TABLES",
    "ShopSources",
    "SourceSchemaError",
    "export_csv",
    "load_model",
    "load_sources",
    "mart_target",
    "read_csv",
    "read_mart",
    "read_source",
    "save_model",
    "source_table_report",
    "write_mart",
]
