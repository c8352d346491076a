"""Small files that make stored results visible, and reading what may not be there yet."""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_missing_path(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


def write_marker(spark: SparkSession, path: str, row: tuple, schema: T.StructType) -> None:
    """Write one row as a file of its own; fails if ``path`` exists."""
    text = F.lit(json.dumps(dict(zip(schema.names, row))))
    spark.range(0, 1, 1, 1).select(F.from_json(text, schema).alias("row")).select("row.*").write.mode("errorifexists").json(path)


def read_markers(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).option("ignoreMissingFiles", "true").json(path)  # old markers may expire meanwhile
    except AnalysisException as error:
        if is_missing_path(error):
            return None
        raise


def read_or_empty(spark: SparkSession, paths, schema: T.StructType) -> DataFrame:
    paths = [p for p in ([paths] if isinstance(paths, str) else list(paths or [])) if p]
    if not paths:
        return spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(*paths)
    except AnalysisException as error:
        if is_missing_path(error):
            return spark.createDataFrame([], schema)
        raise
