"""Score documents with a bidirectional language model.

Masked pseudo-likelihood: every word is hidden in turn and predicted from the
three words on either side; the log-probabilities add up to the document's
score. The edges of a text count as words around it.

The vocabulary is every word of the corpus. How often each one occurs is a
Spark table, and a network says how much likelier than that a word is in its
place. It learns this by telling the words of the corpus from words drawn at
random (noise-contrastive estimation), which needs no sum over the vocabulary;
so probabilities are normalised by training, not by division.

A word's vector is the sum of two hashed rows, and the number of rows follows the
vocabulary up to what a task can hold. Each task trains a copy of the network on its share of the texts;
the copies are averaged, every row by how much its texts had to say about it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from postmood.llm import words as W
from postmood.llm.common import read_documents, staged, text_bytes

SIDE = 3
WIDTH = 16
EDGE = np.uint64(0x5851F42D4C957F2D)
#: Words trained on or scored at once.
CHUNK = 1 << 15
#: Tasks with few texts go over them again until they have made so many steps.
STEPS = 64
RATE = 0.15
#: Rows that make up the vectors of neighbours.
NEAR_ROWS = 1 << 12
#: Rows that are learned: one for so many words, up to what a task can hold.
WORDS_A_ROW, MOST_ROWS = 16, 1 << 17
#: Words with at least this share of the corpus are sent to every task; there
#: can't be more of them than its inverse. The others are joined.
COMMON = 2.0 ** -19
BLOCK = 1 << 12


def vocabulary(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word occurs, by its hash; added up within each
    batch before anything is shuffled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *_hashes(batch.column(0))]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n, pa.int64())], names=["word", "n"])

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    return (W.words(text, lower=True)[2] for text in text_bytes(texts))


def _chunks(texts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """The words of all texts with edges between them, in overlapping pieces in
    which every word but the outer ``SIDE`` ones is to be predicted."""
    edges = np.full(SIDE, EDGE)
    parts, size = [edges], SIDE
    for text in texts:
        parts += [text, edges]
        size += len(text) + SIDE
        if size >= CHUNK + 2 * SIDE:
            rest = np.concatenate(parts)
            while len(rest) >= CHUNK + 2 * SIDE:
                yield rest[:CHUNK + 2 * SIDE]
                rest = rest[CHUNK:]
            parts, size = [rest], len(rest)
    if size > 2 * SIDE:
        yield np.concatenate(parts)


class Network:
    """What stands around a word gives a state: the hashed vectors of its
    neighbours, weighted by place, summed and squashed. ``theta`` is learned:
    the sum of a word's two rows says in which states the word is likely."""

    def __init__(self, theta: np.ndarray):
        self.theta = theta
        rng = np.random.default_rng(0)
        self.near = rng.normal(0, 0.5, (NEAR_ROWS, WIDTH)).astype(np.float32)
        self.places = rng.choice([-1, 1], (2 * SIDE, WIDTH)).astype(np.float32)

    @classmethod
    def fresh(cls, rows: int) -> Network:
        return cls(np.zeros((rows, WIDTH), np.float32))

    def _rows(self, words: np.ndarray) -> np.ndarray:
        last = np.uint64(len(self.theta) - 1)
        return np.stack([words & last, (words >> np.uint64(32)) & last]).astype(np.int64)

    def _state(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        last = np.uint64(NEAR_ROWS - 1)
        near = (self.near[words & last] + self.near[(words >> np.uint64(32)) & last])[at]
        state = np.zeros((len(at) - 2 * SIDE, WIDTH), np.float32)
        for first, weight in zip([x for x in range(2 * SIDE + 1) if x != SIDE], self.places):
            state += near[first:first + len(state)] * weight
        np.tanh(state, out=state)
        state[:, 0] = 1  # lets a word have a constant
        return state

    def gain(self, hashes: np.ndarray) -> np.ndarray:
        """Log of how much likelier each word is in its place than anywhere."""
        words, at = np.unique(hashes, return_inverse=True)
        rows = self._rows(words)
        return np.einsum("ij,ij->i", self._state(words, at), (self.theta[rows[0]] + self.theta[rows[1]])[at[SIDE:-SIDE]])

    def slopes(self, hashes: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``theta`` and the slope of the loss in each of them."""
        words, at = np.unique(hashes, return_inverse=True)
        rows, state, own = self._rows(words), self._state(words, at), at[SIDE:-SIDE]
        real = np.flatnonzero(words[own] != EDGE)
        state, own = state[real], own[real]
        vectors = self.theta[rows[0]] + self.theta[rows[1]]
        order = np.argsort(own.astype(np.uint16), kind="stable")  # a chunk has fewer words than that; short numbers sort faster
        first = np.flatnonzero(np.diff(own[order], prepend=-1))
        slope = 0
        # The words as they stand, then the same words dealt to other places.
        for places, target in ((order, 1), (rng.permutation(len(own)), 0)):
            seen = state[places]
            error = 1 / (1 + np.exp(-np.einsum("ij,ij->i", seen, vectors[own[order]]))) - target
            slope = slope + np.add.reduceat(seen * error[:, None], first, axis=0)
        rows = rows[:, own[order[first]]].ravel()
        order = np.argsort(rows, kind="stable")
        first = np.flatnonzero(np.diff(rows[order], prepend=-1))
        return rows[order[first]], np.add.reduceat(np.concatenate([slope, slope])[order], first, axis=0)

    def learn(self, chunks: Iterable[np.ndarray]) -> np.ndarray:
        """Train on all chunks; returns how much they had to say of each row."""
        rng, steepness, kept, steps = np.random.default_rng(1), np.ones(len(self.theta), np.float32), [], 0

        def step(chunk: np.ndarray) -> None:
            rows, slopes = self.slopes(chunk, rng)
            steepness[rows] += np.einsum("ij,ij->i", slopes, slopes) / WIDTH
            self.theta[rows] -= RATE * slopes / np.sqrt(steepness[rows])[:, None]

        for chunk in chunks:
            if (chunk[SIDE:-SIDE] != EDGE).any():
                step(chunk)
                steps += 1
                if steps < STEPS:
                    kept.append(chunk)
        for again in range(STEPS - steps if kept else 0):
            step(kept[again % len(kept)])
        return steepness - 1


def train(docs: DataFrame) -> tuple[DataFrame, Network]:
    """The vocabulary of all documents and a network that has read them."""
    words = staged(vocabulary(docs))
    rows = 1 << min(max(words.count() // WORDS_A_ROW, 1 << 10), MOST_ROWS).bit_length() - 1
    block = min(rows, BLOCK)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network.fresh(rows)
        weight = network.learn(_chunks(text for batch in batches for text in _hashes(batch.column(0))))[:, None]
        sums = np.hstack([network.theta * weight, weight]).astype(np.float32)
        for at in range(0, rows if weight.any() else 0, block):
            yield pa.RecordBatch.from_arrays([pa.array([at], pa.int64()), pa.array([sums[at:at + block].tobytes()], pa.binary())], names=["at", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[at] = sums.get(at, 0) + np.frombuffer(data.as_buffer(), np.float32)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], names=["at", "sums"])

    copies = docs.select("text").coalesce(2 * docs.sparkSession.sparkContext.defaultParallelism).mapInArrow(run, "at long, sums binary")
    network = Network.fresh(rows)
    for at, sums in copies.repartition("at").mapInArrow(add, "at long, sums binary").collect():
        sums = np.frombuffer(sums, np.float32).reshape(block, WIDTH + 1)
        network.theta[at:at + block] = sums[:, :-1] / np.maximum(sums[:, -1:], 1e-9)
    return words, network


def score(docs: DataFrame, words: DataFrame, network: Network) -> DataFrame:
    """doc_id, n_tokens, log_prob (sum over all words) and mean_log_prob of
    every document. A text without words, or NULL, has the sum 0 and no mean.
    A word that the vocabulary lacks counts as one seen less than once."""
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    is_common = F.col("n") >= COMMON * total
    common = words.where(is_common).toArrow()
    order = np.argsort(known := common["word"].to_numpy().view(np.uint64))
    model = docs.sparkSession.sparkContext.broadcast((network.theta, known[order], np.log1p(common["n"].to_numpy()[order])))
    unseen = -np.log(total + distinct + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        theta, known, logs = model.value
        network = Network(theta)
        for batch in batches:
            texts = list(_hashes(batch.column(1)))
            sizes = np.array([len(text) for text in texts])
            every = np.concatenate([np.zeros(0, np.uint64), *texts])
            gains = [network.gain(chunk)[chunk[SIDE:-SIDE] != EDGE] for chunk in _chunks(texts)]
            different, at = np.unique(every, return_inverse=True)
            place = np.minimum(np.searchsorted(known, different), max(len(known) - 1, 0))
            found = known[place] == different if len(known) else np.zeros(len(different), bool)
            own = np.where(found, logs[place], 0) if len(known) else np.zeros(len(different))
            sums = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0), *gains]) + own[at] + unseen)])
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
            rare = ~found[at]
            listed = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(rare)])[ends], pa.int32()), pa.array(every[rare].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.diff(sums[ends])), listed], names=["doc_id", "n_tokens", "log_prob", "rare"])

    docs = docs.select("doc_id", "text")
    schema = docs.select("doc_id").schema.add("n_tokens", "long").add("log_prob", "double").add("rare", ArrayType(LongType()))
    scored = staged(docs.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode("rare").alias("word")).join(words.where(~is_common), "word").groupBy("row").agg(F.sum(F.log1p("n")).alias("more"))
    log_prob = F.col("log_prob") + F.coalesce("more", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select("doc_id", "n_tokens", log_prob.alias("log_prob"), F.when(F.col("n_tokens") > 0, log_prob / F.col("n_tokens")).alias("mean_log_prob"))


def lm_score_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a model of all of them."""
    docs = read_documents(spark, tables_dir)
    return score(docs, *train(docs))
