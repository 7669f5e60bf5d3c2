"""Rank documents for texts by the words they share, with exact scores.

Documents are indexed where they are read: each task builds blocks of impact-
sorted lists, one per term of the queries, and answers every query on its
block. A query reads its lists from the top, all to the same depth, and keeps
for each document the score read so far and what unread entries could add. It
reads on until the best documents are certain, ties and final scores included.
The best of all blocks are then merged. Two passes over the texts are made, one
for the corpus statistics; only counts and results are shuffled.
"""

from __future__ import annotations

import itertools
import math
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, LongType, StructField, StructType

from postmood.llm.common import read_documents, staged

TOP = 20
#: Postings that one block holds in memory, and terms of the queries that are
#: searched together; more queries take further passes over the documents.
BLOCK_POSTINGS = 2_000_000
TERMS_AT_ONCE = 200_000
FIRST_DEPTH = 64

# ASCII letters and digits and all other characters from U+0080 on make up
# terms; every other byte separates them. Only A-Z are lower-cased.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, with repeats; NULL has none."""
    return (text or b"").translate(_TERM_BYTES).split()


def term_weight(n_docs: int, document_frequency: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * document_frequency + 1)))


def term_impact(tf, length, n_docs: int, n_terms: int):
    """What ``tf`` occurrences in a document of ``length`` terms are worth, for
    integers or integer arrays; ``n_terms`` is the length of all documents."""
    norm = 75 + 25 * length * n_docs // n_terms
    return 1_000_000_000 * tf // (1000 * tf + 12 * norm)


class Block:
    """Impact-sorted lists of some documents: for each term, documents by
    falling impact. Documents are numbered by id."""

    def __init__(self, ids: pa.Array, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_terms: int):
        by_id = pc.sort_indices(ids)
        number = np.empty(len(ids), dtype=np.int64)
        number[by_id.to_numpy()] = np.arange(len(ids))
        order = np.lexsort((-impact, term))
        self.ids, self.doc, self.impact = ids.take(by_id), number[doc[order]], impact[order]
        self.begins = np.searchsorted(term[order], np.arange(n_terms + 1))

    def best(self, query: np.ndarray, weights: np.ndarray, top: int, depth: int = FIRST_DEPTH) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` best documents for distinct terms ``query``, the smaller
        one of equals, and their scores."""
        n = len(self.ids)
        begins, sizes = self.begins[query], self.begins[query + 1] - self.begins[query]
        begins, sizes, weights = (a[sizes > 0] for a in (begins, sizes, weights))
        while True:
            read = np.minimum(sizes, depth)
            of_term = np.repeat(np.arange(len(read)), read)
            at = np.arange(len(of_term)) + np.repeat(begins - np.cumsum(read) + read, read)
            docs = self.doc[at]
            low = np.bincount(docs, self.impact[at] * weights[of_term], n)
            # An unread entry of a list adds at most what the last read one did.
            unread = np.where(read < sizes, self.impact[begins + read - 1] * weights, 0)
            high = low + unread.sum() - np.bincount(docs, unread[of_term], n)
            least = np.partition(low, n - top)[n - top] if top < n else 0
            open_ = np.flatnonzero((high >= least) & (high > 0))
            if (low[open_] == high[open_]).all():
                first = np.lexsort((open_, -low[open_]))[:top]
                return open_[first], low[open_[first]].astype(np.int64)
            depth *= 4


def _query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item, term, n) for every distinct term of each query."""
    id_type = queries.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [Counter(terms(text.as_py())) for text in batch.column(1).cast(pa.large_binary())]
            rows = np.repeat(np.arange(len(counts)), [len(c) for c in counts])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array([t for c in counts for t in c], pa.binary()),
                 pa.array([n for c in counts for n in c.values()], pa.int64())], names=["item", "term", "n"])

    found = queries.select(id_col, text_col).distinct().mapInArrow(run, f"item {id_type}, term binary, n long")
    return found.groupBy("item", "term").agg(F.sum("n").alias("n"))


def _statistics(docs: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and how many documents
    hold each term of the vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_docs, n_terms, frequency = 0, 0, Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()):
                words = terms(text.as_py())
                n_docs += bool(words)
                n_terms += len(words)
                frequency.update(vocabulary.keys() & words)
        found = {-1: n_docs, -2: n_terms, **{vocabulary[term]: n for term, n in frequency.items()}}
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int32()), pa.array(found.values(), pa.int64())], names=["term", "n"])

    counts = {r.term: r.n for r in docs.mapInArrow(run, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return counts.get(-1, 0), counts.get(-2, 0), np.array([counts.get(i, 0) for i in range(len(vocabulary))], dtype=np.int64)


def _answers(docs: DataFrame, asked: list[Row], item_type: DataType, top: int, block_postings: int) -> DataFrame:
    """(item, doc_id, score): the best documents of every block for each query
    in ``asked``, which holds its (item, term, n)."""
    vocabulary = {term: i for i, term in enumerate(sorted({bytes(r.term) for r in asked}))}
    n_docs, n_terms, frequency = _statistics(docs.select("text"), vocabulary)
    weights = np.array([term_weight(n_docs, df) for df in frequency.tolist()], dtype=np.int64)
    by_item: dict = {}
    for r in asked:
        by_item.setdefault(r.item, []).append((vocabulary[bytes(r.term)], r.n))
    items = pa.array(by_item, to_arrow_type(item_type))
    queries = [(term, n * weights[term]) for term, n in (np.array(rows, dtype=np.int64).T for rows in by_item.values())]

    def answer(ids: list[pa.Array], lengths: array, held: list[array]) -> pa.RecordBatch:
        doc, term, tf = (np.frombuffer(a, dtype=np.int64) for a in held)
        impact = term_impact(tf, np.frombuffer(lengths, dtype=np.int64)[doc], n_docs, n_terms)
        block = Block(pa.concat_arrays(ids), doc, term, impact, len(vocabulary))
        found = [block.best(*query, top) for query in queries]
        return pa.RecordBatch.from_arrays(
            [items.take(pa.array(np.repeat(np.arange(len(found)), [len(best) for best, _ in found]))),
             block.ids.take(pa.array(np.concatenate([best for best, _ in found]))),
             pa.array(np.concatenate([score for _, score in found]))], names=["item", "doc_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, held = [], array("q"), [array("q"), array("q"), array("q")]
        for batch in batches:
            at = 0
            for i, text in enumerate(batch.column(1).cast(pa.large_binary())):
                words = terms(text.as_py())
                counts = Counter(filter(vocabulary.__contains__, words))
                held[0].extend(itertools.repeat(len(lengths), len(counts)))
                held[1].extend(map(vocabulary.__getitem__, counts))
                held[2].extend(counts.values())
                lengths.append(len(words))
                if len(held[0]) >= block_postings:
                    yield answer([*ids, batch.column(0)[at:i + 1]], lengths, held)
                    ids, lengths, held, at = [], array("q"), [array("q"), array("q"), array("q")], i + 1
            ids.append(batch.column(0)[at:])
        if len(held[0]):
            yield answer(ids, lengths, held)

    schema = StructType([StructField("item", item_type), docs.schema["doc_id"], StructField("score", LongType())])
    return docs.where(F.col("doc_id").isNotNull()).mapInArrow(run, schema)


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", query_col: str = "text", terms_at_once: int = TERMS_AT_ONCE,
                   block_postings: int = BLOCK_POSTINGS) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for every query.

    Returns (item, rank, doc_id, score); of equal scores the smaller id comes
    first. A query's repeated rows count once, and several texts of one item
    form one query. Documents without an id count in the corpus statistics but
    are not returned; repeated rows are ranked one by one. NULL texts have no
    terms.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    asked = staged(_query_terms(queries, item_col, query_col))
    parts = math.ceil(asked.count() / terms_at_once)
    found = asked.select("item", F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    for part in range(parts):
        rows = asked.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).collect()
        if rows:
            found = found.unionByName(_answers(docs, rows, asked.schema["item"].dataType, top, block_postings))
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select(F.col("item").alias(item_col), "rank", F.col("doc_id").alias(id_col), "score"))


def ranked_documents_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents nearest to each benchmark item."""
    return rank_documents(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
