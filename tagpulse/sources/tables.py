"""Batch readers of the pipeline's tables.

Tables are read with their fixed schemas, so nothing is inferred from data
and a column missing from the files reads as null.  A folder of tables
holds one ``<name>.parquet`` per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tagpulse import schemas

TABLES = {
    "master_posts": schemas.MASTER,
    "topic_log": schemas.TOPIC,
    "statuses": schemas.STATUS,
    "tracked_phrases": schemas.PHRASES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_master(spark: SparkSession, folder: str) -> DataFrame:
    """The master archive: every write of every post."""
    return load_master(spark, table_path(folder, "master_posts"))


def load_master(spark: SparkSession, path: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """A master archive kept at ``path`` in any format that Spark has a source for."""
    return spark.read.schema(schemas.MASTER).format(fmt).options(**(options or {})).load(path)


def read_topic(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the post topic, as a batch."""
    return read_parquet(spark, table_path(folder, "topic_log"), schemas.TOPIC)


def read_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Raw statuses as landed from the feed."""
    return read_parquet(spark, table_path(folder, "statuses"), schemas.STATUS)


def read_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The tracked phrases."""
    return read_parquet(spark, table_path(folder, "tracked_phrases"), schemas.PHRASES)


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
