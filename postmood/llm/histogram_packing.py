"""Pack tokenised documents into sequences by their length histogram.

Full sequences are cut off long documents first. What is left is packed by
recipes: sets of two or three lengths that fill a sequence exactly. How often
to use each recipe follows from the histogram of lengths by non-negative least
squares; the counts are rounded and carried out while documents of the needed
lengths last. The rest is packed greedily, and only there are documents cut to
fill the last gaps. A sequence may also end at a power of two, so the very last
tokens need no padding either.

Each task packs the documents it reads, in blocks of bounded size, and hands
out pieces only: no shuffle, and a lost task is simply run again.
"""

from __future__ import annotations

import bisect
import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.llm.byte_bpe import byte_tokenizer
from postmood.llm.common import read_documents

SEQUENCE_LENGTH = 1024
#: Tokens that a task packs together.
BLOCK_TOKENS = 1 << 24
PIECES_AT_ONCE = 10_000
END_OF_DOCUMENT = 0
#: Steps of the least-squares solver at most.
MAX_STEPS = 100


def recipes(lengths: np.ndarray, total: int) -> np.ndarray:
    """All sets of two or three of the given lengths with this total, one per
    row from the smallest on; a pair starts with 0."""
    known = np.zeros(total + 1, dtype=bool)
    known[lengths] = True
    first, second = (a.ravel() for a in np.meshgrid(np.append(0, lengths), lengths, indexing="ij"))
    third = total - first - second
    fits = (first <= second) & (second <= third)
    found = np.stack([first, second, third], axis=1)[fits]
    return found[known[found[:, 2]]]


def recipe_counts(recipes: np.ndarray, histogram: np.ndarray, max_steps: int = MAX_STEPS) -> np.ndarray:
    """How often to use each recipe, so that together they use as nearly as
    possible what the histogram holds: non-negative least squares.

    Every step moves the recipes that gain most, no two with a common length,
    each to its own best count. Those don't disturb one another, so the squared
    error falls with every step.
    """
    counts, rest = np.zeros(len(recipes)), histogram.astype(float)
    used = recipes > 0
    size = ((recipes[:, :, None] == recipes[:, None, :]) & used[:, None, :]).sum(axis=(1, 2))
    prefer = np.sqrt(size) * (1 + 1e-6 * np.random.default_rng(0).random(len(recipes)))  # no ties
    for _ in range(max_steps):
        move = np.maximum(rest[recipes].sum(axis=1) / size, -counts)
        gain = np.abs(move) * prefer
        best = np.full(len(rest), 0.25)  # smaller moves are lost in rounding
        np.maximum.at(best, recipes.ravel(), np.repeat(gain, 3))
        chosen = np.flatnonzero(((gain[:, None] >= best[recipes]) | ~used).all(axis=1))
        if not len(chosen):
            break
        counts[chosen] += move[chosen]
        np.subtract.at(rest, recipes[chosen].ravel(), np.repeat(move[chosen], 3))
        rest[0] = 0
    return counts


def fill_greedily(lengths: list[int], capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(item, start, length, sequence, offset) of every piece of the items: the
    longest item that fits comes next, and if none does, the longest is cut."""
    left = sorted((length, item, 0) for item, length in enumerate(lengths))
    total, sequence = sum(lengths), 0
    while left:
        size = capacity if total >= capacity else 1 << total.bit_length() - 1
        total, offset = total - size, 0
        while offset < size:
            length, item, start = left.pop(bisect.bisect_right(left, (size - offset, math.inf)) - 1)  # -1 is the longest
            piece = min(length, size - offset)
            yield item, start, piece, sequence, offset
            offset += piece
            if piece < length:
                bisect.insort(left, (length - piece, item, start + piece))
        sequence += 1


def pack_lengths(lengths: np.ndarray, capacity: int = SEQUENCE_LENGTH) -> np.ndarray:
    """Rows (item, start, length, sequence, offset) of every piece of the items."""
    full, rest = np.divmod(lengths, capacity)
    item = np.repeat(np.arange(len(lengths)), full)
    start = (np.arange(len(item)) - np.repeat(np.cumsum(full) - full, full)) * capacity
    pieces = [np.stack([item, start, np.full_like(item, capacity), np.arange(len(item)), np.zeros_like(item)])]
    n_sequences = len(item)

    def place(items: np.ndarray, sequences: np.ndarray, offset: int) -> None:
        pieces.append(np.stack([items, lengths[items] - rest[items], rest[items], sequences, np.full_like(items, offset)]))

    by_length, histogram = np.argsort(rest, kind="stable"), np.bincount(rest, minlength=capacity)
    begins = np.cumsum(histogram) - histogram
    histogram[0] = 0
    options = recipes(np.flatnonzero(histogram), capacity)
    counts = np.rint(recipe_counts(options, histogram)).astype(np.int64)
    for i in np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]:
        parts = [int(length) for length in options[i] if length]
        times = min(int(counts[i]), *(int(histogram[length]) // parts.count(length) for length in parts))
        offset = 0
        for length in parts:
            histogram[length] -= times
            at = begins[length] + histogram[length]
            place(by_length[at:at + times], n_sequences + np.arange(times), offset)
            offset += length
        n_sequences += times

    others = np.concatenate([by_length[b:b + n] for b, n in zip(begins, histogram)])
    greedy = np.array(list(fill_greedily(rest[others].tolist(), capacity)), dtype=np.int64).reshape(-1, 5).T
    greedy[1] += (lengths - rest)[others][greedy[0]]
    greedy[0], greedy[3] = others[greedy[0]], greedy[3] + n_sequences
    return np.concatenate([*pieces, greedy], axis=1).T


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = SEQUENCE_LENGTH, block_tokens: int = BLOCK_TOKENS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every document and place all of it in sequences.

    One row per piece: document id, ``start`` (its ids before the piece),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and
    ``ids``, little-endian unsigned 32-bit integers. Every document ends with
    the id 0; a NULL or empty text is that one id. Repeated rows and NULL ids
    are kept, other columns are not passed on. Sequences have no gaps and hold
    ``capacity`` tokens (a power of two), but for a few per block that hold a
    smaller power of two.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, first = byte_tokenizer(ranks_path), TaskContext.get().partitionId() << 40
        doc_ids, tokens, lengths = [], [], []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal doc_ids, tokens, lengths, first
            ids, sizes, data = pa.concat_arrays(doc_ids), np.array(lengths), np.concatenate(tokens)
            begins = np.cumsum(sizes) - sizes
            pieces = pack_lengths(sizes, capacity)
            for at in range(0, len(pieces), PIECES_AT_ONCE):
                item, start, length, sequence, offset = pieces[at:at + PIECES_AT_ONCE].T
                places = (begins[item] + start).tolist()
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(item)), pa.array(start), pa.array(length), pa.array(sizes[item]), pa.array(first + sequence), pa.array(offset),
                     pa.array([data[a:a + n].tobytes() for a, n in zip(places, length.tolist())], pa.binary())],
                    names=[id_col, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            first += int(pieces[:, 3].max()) + 1
            doc_ids, tokens, lengths = [], [], []

        n_tokens = 0
        for batch in batches:
            at = 0
            for i, text in enumerate(batch.column(1)):
                parts = [*tokenizer.encode(text.as_py() or ""), np.array([END_OF_DOCUMENT], dtype="<u4")]
                tokens += parts
                lengths.append(sum(map(len, parts)))
                n_tokens += lengths[-1]
                if n_tokens >= block_tokens:
                    doc_ids.append(batch.column(0)[at:i + 1])
                    yield from packed()
                    at, n_tokens = i + 1, 0
            doc_ids.append(batch.column(0)[at:])
        if lengths:
            yield from packed()

    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def packed_documents_at(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 1024 tokens, with a checksum of each piece."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(read_documents(spark, tables_dir), f"{folder}/byte_bpe_50k.tiktoken")
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
