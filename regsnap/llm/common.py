"""Helpers that the corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regsnap.plans.context import ensure_checkpoint_dir


def shared_folder(spark: SparkSession, label: str) -> str:
    """A new folder name below the session's checkpoint folder, which the whole cluster can reach."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    For results that several later steps read: they are computed once, and
    a lost executor costs a reread instead of a recomputation.
    """
    path = shared_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_below(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows, else as it is.

    Both ways give the same rows; above the bound the join shuffles.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its id's text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def text_slices(batches: Iterator[pa.RecordBatch], max_bytes: int, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in runs whose texts hold at most ``max_bytes`` together, or one text that is longer."""
    for batch in batches:
        first, held = 0, 0
        for i, size in enumerate(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()):
            held += size
            if held > max_bytes and i > first:
                yield batch.slice(first, i - first)
                first, held = i, size
        if batch.num_rows > first:
            yield batch.slice(first)
