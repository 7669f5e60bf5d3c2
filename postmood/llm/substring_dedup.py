"""Remove passages that an earlier document already has.

Seed and extend: of the word runs in every window of a document the one with
the smallest hash is an anchor (winnowing), so documents that share a window
share its anchor. Anchors that several documents have are the seeds. Around
them, and only there, the windows are hashed in both directions as far as
they belong to the seed, and each window is traced to the smallest document
that has it. What is covered by repeated windows adds up to the maximal
repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postmood.llm import words as W
from postmood.llm.common import read_documents, text_bytes

WINDOW = 13
ANCHOR = 5
#: Equal texts have equal names.
NAME = "xxhash64(text)"


def anchors(hashes: np.ndarray, window: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words, and for every window of ``window``
    words which run is its anchor."""
    runs = W.windows(hashes, size)
    width = window - size + 1
    if len(runs) < width:
        return runs, np.zeros(0, dtype=np.int64)
    choice = np.lib.stride_tricks.sliding_window_view(runs, width).argmin(axis=1)
    return runs, choice + np.arange(len(choice))


def _flat(batch: pa.RecordBatch, found: list[np.ndarray], key: str, name: str) -> pa.RecordBatch:
    """One row for each number found in each text, with the text's key."""
    rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
    values = np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)
    return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(values)], names=[key, name])


def repeated_windows(docs: DataFrame, firsts: DataFrame, window: int = WINDOW, size: int = ANCHOR) -> DataFrame:
    """(doc_id, repeats): hashes of the windows of a document that also start
    in a document with a smaller id. Documents without any are left out.

    ``firsts`` has the smallest id (first) of every text (name). Copies of a
    text are seen only once, and only the first of them is searched.
    """
    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in text_bytes(batch.column(1)):
                runs, chosen = anchors(W.words(text)[2], window, size)
                found.append(np.unique(runs[np.unique(chosen)]))
            yield _flat(batch, found, "name", "anchor")

    # One shuffle by anchor tells which anchors several texts have.
    of_anchor = Window.partitionBy("anchor")
    seeds = (docs.select(F.expr(NAME).alias("name"), "text").mapInArrow(find_anchors, "name long, anchor long")
             .select("name", "anchor", F.min("name").over(of_anchor).alias("a"), F.max("name").over(of_anchor).alias("b")).where("a < b"))
    seeded = (seeds.groupBy("name").agg(F.collect_set("anchor").alias("seeds"))
              .join(firsts, "name").select(F.col("first").alias("doc_id"), "seeds"))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, seeds in zip(text_bytes(batch.column(1)), batch.column(2)):
                hashes = W.words(text)[2]
                runs, chosen = anchors(hashes, window, size)
                near = np.isin(runs[chosen], seeds.values.to_numpy().view(np.uint64))
                found.append(np.unique(W.windows(hashes, window)[near]))
            yield _flat(batch, found, "doc_id", "window")

    extended = docs.join(seeded, "doc_id").select("doc_id", "text", "seeds").mapInArrow(extend, "doc_id long, window long")
    first = F.min("doc_id").over(Window.partitionBy("window")).alias("first")
    return extended.select("doc_id", "window", first).where("first < doc_id").groupBy("doc_id").agg(F.collect_set("window").alias("repeats"))


def drop_repeats(docs: DataFrame, window: int = WINDOW, keep_text: bool = True) -> DataFrame:
    """Take every word out of a text that lies in a run of ``window`` words
    which also starts in a document with a smaller id.

    Returns doc_id, n_words, n_removed, kept_sha256 and, with ``keep_text``,
    the text of the words that stay, joined by single spaces. A NULL text has
    no words; a document without an id neither loses words nor takes any from
    others; rows that share an id don't count as earlier than each other.
    """
    docs = docs.select("doc_id", "text")
    known = docs.where("doc_id is not null")
    named = known.select("doc_id", F.expr(NAME).alias("name"))
    firsts = named.groupBy("name").agg(F.min("doc_id").alias("first"))
    copies = named.join(firsts, "name").where("first < doc_id").groupBy("doc_id").agg(F.collect_set("name").alias("copies"))
    repeats = repeated_windows(known, firsts, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, sums, texts = [], [], [], []
            for text, repeats, copy in zip(text_bytes(batch.column(1)), batch.column(2), batch.column(3).to_pylist()):
                kept = text.tobytes().split()
                counts.append(len(kept))
                if copy and len(kept) >= window:
                    kept = []
                elif repeats.is_valid:
                    again = np.isin(W.windows(W.words(text)[2], window), repeats.values.to_numpy().view(np.uint64))
                    gone = W.covered(np.flatnonzero(again), window, len(kept)).tolist()
                    kept = [word for word, drop in zip(kept, gone) if not drop]
                removed.append(counts[-1] - len(kept))
                joined = b" ".join(kept)
                sums.append(hashlib.sha256(joined).hexdigest())
                if keep_text:
                    texts.append(joined.decode())
            arrays = [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(sums, pa.string())]
            names = ["doc_id", "n_words", "n_removed", "kept_sha256"]
            if keep_text:
                arrays, names = [*arrays, pa.array(texts, pa.string())], [*names, "text"]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    columns = "doc_id long, n_words long, n_removed long, kept_sha256 string" + (", text string" if keep_text else "")
    judged = (known.join(repeats, "doc_id", "left").join(copies, "doc_id", "left")
              .select("doc_id", "text", "repeats", F.array_contains("copies", F.expr(NAME)).alias("copy")))
    nameless = docs.where("doc_id is null").select("doc_id", "text", F.lit(None).cast("array<long>").alias("repeats"), F.lit(False).alias("copy"))
    return judged.union(nameless).mapInArrow(run, columns)


def substring_dedup_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    return drop_repeats(read_documents(spark, tables_dir), keep_text=False)
