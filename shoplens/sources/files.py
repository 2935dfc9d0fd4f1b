"""Report files (CSV with a header row) and saved model pipelines."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header row and no index column.

    Text keeps its leading and trailing spaces. Array columns are written as JSON text, as CSV has no array type. ``single_file`` puts the
    rows in one part file, keeping the frame's order; use it only for report-sized frames.
    Per-user reports are written as a folder of part files, one per partition.
    """
    cols = [
        F.to_json(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))
        else F.col(f.name)
        for f in df.schema.fields
    ]
    out = df.select(cols)
    if single_file:
        out = out.coalesce(1)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report written by :func:`export_csv` back with its original schema."""
    text_schema = T.StructType(
        [
            T.StructField(f.name, T.StringType())
            if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))
            else f
            for f in schema.fields
        ]
    )
    raw = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )
    return raw.select(
        [
            F.from_json(F.col(f.name), f.dataType).alias(f.name)
            if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def save_model(model: PipelineModel, path: str) -> None:
    """Persist a fitted pipeline (encoders and estimator together), replacing ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a pipeline saved by :func:`save_model`."""
    return PipelineModel.load(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``; storage errors are raised, not taken for a no."""
    try:
        spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True
