"""Pack tokenised documents into sequences of a fixed length.

Hierarchical best-fit packing: pieces are dealt evenly over tasks, each task
packs its share best-fit and hands out the nearly full sequences; the
contents of the others go up the tree, into fewer tasks, for another
best-fit round, until one task's worth is left. No task holds more than
``ITEMS_PER_TASK`` pieces.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.llm.common import read_documents, staged
from postmood.llm.word_tokens import word_tokenizer

SEQUENCE_LENGTH = 2048
ITEMS_PER_TASK = 100_000
#: A sequence with at most this share of room left is finished at once.
SLACK = 0.01
END_OF_DOCUMENT = 0


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_LENGTH,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every document and cut the ones longer than ``capacity``.

    One row per piece: document id, piece (from 0), start (ids before it),
    length, CRC-32 of its ids. Every document ends with the id 0; a NULL or
    empty text is that one id. Repeated rows and NULL ids are kept.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            rows, pieces = [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.append(tokenizer.encode(text.as_py() or ""), np.array([END_OF_DOCUMENT], "<u4"))
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append(row)
                    pieces.append((piece, start, len(part), zlib.crc32(part.astype("<u4").tobytes())))
            piece, start, length, crc = zip(*pieces) if pieces else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                names=[id_col, "piece", "start", "length", "ids_crc32"])

    return docs.select(id_col, text_col).mapInArrow(
        tokenise, f"`{id_col}` {id_type}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int], list[int]]:
    """Best-fit decreasing: bin and offset of each item, and room left per bin."""
    bins, offsets, left = [0] * len(lengths), [0] * len(lengths), []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while an open bin has room r
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        size = lengths[i]
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, target = capacity, len(left)
            left.append(capacity)
        bins[i], offsets[i] = target, capacity - room
        room -= size
        left[target] = room
        if room:
            by_room[room].append(target)
            rooms |= 1 << room
    return bins, offsets, left


def pack(items: DataFrame, capacity: int = SEQUENCE_LENGTH, length_col: str = "length",
         items_per_task: int = ITEMS_PER_TASK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to items of 1 to ``capacity`` tokens.

    Items keep all their columns; columns named like the two new ones are
    replaced. Sequences have no gaps. An empty table stays empty.
    """
    items = items.drop("sequence_id", "offset")
    schema = items.schema.add("sequence_id", "long").add("offset", "long")

    def round_of(level: int, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            batches = list(batches)
            if not batches:
                return
            table = pa.Table.from_batches(batches)
            bins, offsets, left = best_fit(table.column(length_col).to_pylist(), capacity)
            first = level << 56 | TaskContext.get().partitionId() << 32
            full = [last or room <= SLACK * capacity for room in left]
            ids = [first + b if full[b] else None for b in bins]
            yield from (table.append_column("sequence_id", pa.array(ids, pa.int64()))
                        .append_column("offset", pa.array(offsets, pa.int64()))
                        .combine_chunks().to_batches(max_chunksize=10_000))
        return run

    rest, finished, before = staged(items), [], math.inf
    for level in range(128):
        n = rest.count()
        tasks = max(1, math.ceil(n / items_per_task))
        # Items that hardly shrank in number don't fit together better in fewer tasks.
        last = tasks == 1 or n > 0.9 * before
        packed = staged(rest.repartition(tasks).mapInArrow(round_of(level, last), schema))
        finished.append(packed.where(F.col("sequence_id").isNotNull()))
        if last:
            break
        rest, before = packed.where(F.col("sequence_id").isNull()).drop("sequence_id", "offset"), n
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenise, cut and pack documents: one row per piece with its place."""
    return pack(token_pieces(docs, tokenizer_path, capacity), capacity)


def packed_documents_at(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_documents(spark, tables_dir), f"{folder}/word_bpe_49k.json")
