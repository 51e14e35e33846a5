"""Helpers shared by the corpus operators.

A word is a run of characters other than ASCII white space.  Text functions
work on UTF-8 bytes, where ``lower`` changes only A-Z and ``split`` cuts only
at ASCII white space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from loadcast.session import new_run_dir

ROW_KEY = ["row_hash", "row_check"]


def texts(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes; a null is an empty text."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def packed(docs: DataFrame) -> DataFrame:
    """Each row as one struct ``doc`` beside a content hash of its id and text.

    Packing keeps a caller's extra columns from clashing with an operator's
    own.  The two hashes together have 96 bits and are equal for equal rows.
    """
    return docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row_hash"),
                       F.hash("text", "doc_id").alias("row_check"))


def stored(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, which cuts its lineage."""
    path = new_run_dir(df.sparkSession, name)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def per_batch(function: Callable[[pa.RecordBatch], dict | None], schema: pa.Schema):
    """Wrap ``function``, which turns one record batch into columns, for ``mapInArrow``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = function(batch) if batch.num_rows else None
            if columns is not None:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[field.name], field.type) for field in schema], schema=schema)
    return run


def bucket(doc_id: Column, parts: int) -> Column:
    """Stable part of a document, from the CRC-32 of its id as text (null: part of the empty text)."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(parts))
