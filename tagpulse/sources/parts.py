"""Stored datasets that change part by part.

A dataset consists of named parts, each a folder of Parquet files.  A change writes
new folders and then one marker that names all current parts, so readers always see
a complete state and unchanged parts are never rewritten::

    <id>/...        folders written by one change
    _versions/<n>   one marker per change: its number and where every part is

After each change, folders that none of the newest few states needs are removed, as
long as this object wrote them, so readers have the time of some changes to finish; a
process that was stopped leaves behind at most what its newest states named.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse.sources.markers import read_markers, read_or_empty, write_marker
from tagpulse.sources.workspace import remove_folder

_VERSION = T.StructType([T.StructField("version", T.LongType()), T.StructField("parts", T.MapType(T.StringType(), T.StringType()))])


class Parts:
    def __init__(self, spark: SparkSession, root: str, keep: int = 2):
        self.spark, self.keep = spark, keep
        self.root = root.rstrip("/")
        self._own: set[str] = set()
        self._recent: list[tuple[str, dict[str, str]]] = []

    def current(self) -> tuple[int, dict[str, str]]:
        """Number of the newest version and the path of each part; -1 and none before the first."""
        versions = read_markers(self.spark, f"{self.root}/_versions/*", _VERSION)
        newest = versions.orderBy(F.desc("version")).first() if versions is not None else None
        return (newest.version, newest.parts) if newest else (-1, {})

    def new_folder(self) -> str:
        """A folder for the parts that one change writes."""
        name = uuid.uuid4().hex
        self._own.add(name)
        return f"{self.root}/{name}"

    def publish(self, version: int, parts: dict[str, str]) -> None:
        """Make ``parts`` the current state.  Fails if another writer published this version."""
        marker = f"{self.root}/_versions/{version:020d}"
        write_marker(self.spark, marker, (version, parts), _VERSION)
        self._recent.append((marker, parts))
        if len(self._recent) > self.keep:
            self._expire(*self._recent.pop(0))

    def read(self, paths: list[str], schema: T.StructType) -> DataFrame:
        return read_or_empty(self.spark, sorted(paths), schema)

    def added(self, parts: dict[str, str], kind: str, path: str, batch_id: int, schema: T.StructType, width: int = 20) -> dict[str, str]:
        """``parts`` with one more folder of a kind that only grows.

        ``width`` folders of one size are joined into one of the next, so their
        number grows with the logarithm of the batches, and a row is seldom copied.
        """
        parts, level = parts | {f"{kind}-0-{batch_id}": path}, 0
        while len(full := [name for name in parts if name.startswith(f"{kind}-{level}-")]) >= width:
            joined = f"{self.new_folder()}/{kind}"
            self.read([parts[name] for name in full], schema).write.parquet(joined)
            level += 1
            parts = {name: path for name, path in parts.items() if name not in full} | {f"{kind}-{level}-{batch_id}": joined}
        return parts

    def _folder(self, path: str) -> str:
        return path[len(self.root) + 1 :].split("/")[0]

    def _expire(self, marker: str, parts: dict[str, str]) -> None:
        needed = {path for _, recent in self._recent for path in recent.values()}
        folders = {self._folder(path) for path in needed}
        dropped = {path for path in parts.values() if path not in needed and self._folder(path) in self._own}
        whole = {f"{self.root}/{self._folder(path)}" for path in dropped if self._folder(path) not in folders}
        for path in [marker, *whole, *(p for p in dropped if self._folder(p) in folders)]:
            remove_folder(self.spark, path)


class ChangeLog:
    """Running values of a streaming query: a base, and the rows that each micro-batch since has changed.

    Every row replaces the earlier one with the same ``keys``.  Once ``fold_every``
    micro-batches have been added, they are folded into a new base, so the number
    of files stays bounded.  A micro-batch that is replayed after a restart is left alone.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: tuple[str, ...], fold_every: int = 20):
        self.parts = Parts(spark, path, keep=10)  # micro-batches may follow each other quickly
        self.path = self.parts.root
        self.columns, self.keys, self.fold_every = schema.names, keys, fold_every
        self.stored = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
        self._state: tuple[int, dict[str, str]] | None = None

    def write(self, changed: DataFrame, batch_id: int) -> None:
        """Store the rows that a micro-batch changed."""
        version, parts = self._state or self.parts.current()
        if batch_id <= version:
            return
        if len(parts) > self.fold_every:
            base = f"{self.parts.new_folder()}/base"
            self._newest(parts).write.parquet(base)
            parts = {"base": base}
        path = f"{self.parts.new_folder()}/changes"
        changed.select(*self.columns, F.lit(batch_id).cast("long").alias("batch_id")).write.parquet(path)
        self._state = batch_id, parts | {f"changes-{batch_id}": path}
        self.parts.publish(*self._state)

    def read(self) -> DataFrame:
        """The newest row of every key."""
        return self._newest(self.parts.current()[1]).select(*self.columns)

    def _newest(self, parts: dict[str, str]) -> DataFrame:
        rows = self.parts.read(list(parts.values()), self.stored)
        others = [c for c in self.columns if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*others, "batch_id"), "batch_id").alias("row"))
        return newest.select(*self.keys, "row.*")
