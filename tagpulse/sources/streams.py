"""Streaming sources: landed files or a Kafka topic, with fixed schemas.

A file source may name a folder or a single file; a single file is read as
its folder restricted to that file name, because Spark's file stream lists
folders.  ``max_files`` caps the files per micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse import schemas
from tagpulse.sources.tables import table_path


def file_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        folder, name = os.path.split(local.rstrip("/"))
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """A Kafka subscription; its columns match the topic schema."""
    return spark.readStream.format("kafka").options(**options).load()


def _with_offsets(records: DataFrame) -> DataFrame:
    """Topic records from published files, each with an offset that grows within its partition.

    A micro-batch writes one file a partition, with one publish time.  The
    offset counts milliseconds since 2020, with room for four million rows in each.
    """
    millis = F.unix_millis("timestamp") - F.lit(1_577_836_800_000)
    offset = F.shiftleft(millis, 22) + F.col("_metadata.row_index")
    return records.withColumn("offset", offset).select(*schemas.TOPIC.names)


def published_topic(spark: SparkSession, path: str) -> DataFrame:
    """All records of a file-backed topic that the collector wrote."""
    return _with_offsets(spark.read.schema(schemas.TOPIC).parquet(path))


def published_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A file-backed topic that the collector writes, as a stream from its earliest record."""
    return _with_offsets(file_stream(spark, path, schemas.TOPIC, max_files=max_files))


def topic_stream(
    spark: SparkSession,
    folder: str | None = None,
    max_files: int | None = None,
    kafka_options: dict[str, str] | None = None,
    starting_ms: int | None = None,
) -> DataFrame:
    """The post topic as a stream: Kafka when options are given, else landed topic files.

    ``starting_ms`` skips records published before that time: Kafka starts
    reading at that timestamp, landed files are filtered on it.  Without it,
    a new query reads all retained records unless the options say otherwise.
    """
    if kafka_options:
        options = dict(kafka_options)
        if starting_ms is not None:
            options.setdefault("startingTimestamp", str(starting_ms))
        elif "startingTimestamp" not in options:
            options.setdefault("startingOffsets", "earliest")
        return kafka_stream(spark, options)
    stream = file_stream(spark, table_path(folder, "topic_log"), schemas.TOPIC, max_files=max_files)
    if starting_ms is not None:
        stream = stream.filter(F.col("timestamp") >= F.timestamp_millis(F.lit(starting_ms)))
    return stream


def status_stream(spark: SparkSession, folder: str, max_files: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Landed statuses as a stream with the fixed status schema."""
    path = table_path(folder, "statuses") if fmt == "parquet" else folder
    return file_stream(spark, path, schemas.STATUS, fmt=fmt, max_files=max_files)
