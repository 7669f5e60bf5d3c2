"""Shared pieces of the corpus operators: reading, staging and Arrow columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.session import work_root

#: Tables that carry lists are broadcast up to this size, not by their rows.
MAX_BROADCAST_BYTES = 64 << 20


def read_documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The documents table, by default its id and text."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet").select(*(columns or ("doc_id", "text")))


def staged(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that later jobs read
    it instead of computing it again, also after an executor is lost."""
    work_root(df.sparkSession)
    return df.checkpoint()


def broadcast_if_light(df: DataFrame, n_listed: str, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark a staged table of ids and lists for broadcast if it is small, taking
    80 bytes a row and 12 for each of the ``n_listed`` (SQL) entries of a row."""
    size = df.agg(F.expr(f"sum(80L + 12L * {n_listed})")).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def text_bytes(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each string, NULL as empty, without copying them."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield data[start:end]
