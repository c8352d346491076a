"""Shared steps of the operators that read whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds at most ``limit`` bytes a slice; a longer text is a slice of its own."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def map_texts(docs: DataFrame, keep: list[str], schema: str, make: Callable[[list[str]], dict[str, list]], text: str = "text") -> DataFrame:
    """``keep`` columns of ``docs`` beside the columns that ``make`` derives from each slice of texts.

    ``schema`` lists the derived columns in DDL.  ``make`` gets the texts (null
    as "") and returns one list or array per derived column.  A text that is
    itself kept travels once.
    """
    extra = [] if text in keep else [F.col(text).cast("string").alias("text__")]
    source = docs.select(*keep, *extra)
    read = text if text in keep else "text__"
    out = StructType([*source.schema.fields[: len(keep)], *StructType.fromDDL(schema).fields])
    names, types = out.names, to_arrow_schema(out).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, read):
            made = make([t or "" for t in part.column(read).to_pylist()])
            kept = [part.column(i) for i in range(len(keep))]
            yield pa.RecordBatch.from_arrays([*kept, *(pa.array(made[n], t) for n, t in zip(names[len(keep):], types[len(keep):]))], names=names)

    return source.mapInArrow(run, out)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with columns named by position, so that derived columns can't clash with them."""
    return docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))


def restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from rows derived from ``numbered(docs)``."""
    return rows.select(*(F.col(f"c{i}").alias(name) for i, name in enumerate(docs.columns)))


def text_column(docs: DataFrame, name: str = "text") -> str:
    """The name of a column in ``numbered(docs)``."""
    return f"c{docs.columns.index(name)}"


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """True for documents whose CRC-32 of the id's decimal text falls into ``fold``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))
