"""Remove lines that repeat an earlier line, exactly or with one word edited.

Deletion-neighbourhood join: two lines are at most one word edit apart if and
only if they are equal after leaving out at most one word of each, at the same
place for a replaced word. Leaving out every word in turn gives a line's
variants as hashed keys, and equal keys meet in a join. Keys carry the place
of the missing word, so meeting at the same place verifies the edit distance.

Exact copies are found for lines of any length. An edited word makes a repeat only
in lines that are long enough to be recognised without it; where a script has no
spaces, characters take the place of words.

An edit leaves the first or the last half of a line as it is. So variants are
made only of lines that share a half with another line, which spares most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.llm import words as W
from postmood.llm.common import broadcast_if_light, read_documents, staged, text_bytes

#: With a word edited, shorter lines say too little to count as repeats. Two
#: characters count as a word in scripts without spaces.
MIN_WORDS = 5


def _spaced(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text with spaces around each character of the scripts that have none
    (Chinese, Japanese, Thai, Lao, Burmese, Khmer), and where these begin."""
    lead = np.flatnonzero(text >= 0xE0)
    if not len(lead):
        return text, lead
    first, second = text[lead], text[lead + 1]
    alone = ((first >= 0xE3) & (first <= 0xE9) | (first == 0xE0) & (second >= 0xB8) & (second <= 0xBB) | (first == 0xF0) & (second >= 0xA0) & (second <= 0xB3)
             | (first == 0xE1) & ((second >= 0x80) & (second <= 0x82) | (second == 0x9E) | (second == 0x9F)))
    lead, size = lead[alone], np.where(first[alone] == 0xF0, 4, 3)
    return np.insert(text, np.stack([lead, lead + size], axis=1).ravel(), 0x20), lead + 2 * np.arange(len(lead)) + 1


class Lines:
    """The lines of a text that have any words; those of at least ``min_words``
    words are ``long``.

    Every hash is a difference of running sums over the words of the text,
    each weighted by its place, so all lines are hashed in a few steps.
    """

    def __init__(self, text: np.ndarray, min_words: int):
        text, characters = _spaced(text)
        starts, _, hashes = W.words(text)
        bounds = np.searchsorted(starts, np.concatenate([[0], np.flatnonzero(text == 0x0A), [len(text)]]))
        self.number = np.flatnonzero(np.diff(bounds))
        self.first, self.end = bounds[self.number], bounds[self.number + 1]
        places = np.searchsorted(starts, characters)
        self.long = 2 * (self.end - self.first) - np.searchsorted(places, self.end) + np.searchsorted(places, self.first) >= 2 * min_words
        power, self.inverse = W.powers(len(hashes) + 2)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * power[:len(hashes)])])
        self.hash = W.mix(self._part(self.first, self.end) + self._size(self.end - self.first))

    def _part(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[first]) * self.inverse[first]

    @staticmethod
    def _size(n: np.ndarray) -> np.ndarray:
        return n.astype(np.uint64)

    def halves(self) -> np.ndarray:
        """Four hashes per long line: of its first and its last words, as many as fit
        into half of the line and half of a line that is one word shorter."""
        columns, first, end = [], self.first[self.long], self.end[self.long]
        for size in ((end - first - 1) // 2, (end - first) // 2):
            columns.append(W.mix(self._part(first, first + size) + self._size(2 * size)))
            columns.append(W.mix(self._part(end - size, end) + self._size(2 * size + 1)))
        return np.stack(columns, axis=1)

    def variants(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lengths of the chosen lines, and for each of their words the hash of
        the line without it."""
        first, end = self.first[chosen], self.end[chosen]
        sizes = end - first
        line = np.repeat(np.arange(len(sizes)), sizes)
        word = np.arange(len(line)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[line]
        behind = (self.sums[end[line]] - self.sums[word + 1]) * self.inverse[first[line] + 1]
        return sizes, W.mix(self._part(first[line], word) + behind + self._size(sizes[line] - 1))


def _rows(ids: pa.Array, lines: list[np.ndarray], hashes: list[np.ndarray], keys: list[np.ndarray], sizes: list[np.ndarray], name: str) -> pa.RecordBatch:
    """One row per line: document id, line, hash and a list of ``sizes`` keys."""
    join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts])
    row = np.repeat(np.arange(len(lines)), [len(x) for x in lines])
    offsets = np.concatenate([[0], np.cumsum(join(sizes, np.int64))])
    listed = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(join(keys, np.uint64).view(np.int64)))
    return pa.RecordBatch.from_arrays([ids.take(pa.array(row)), pa.array(join(lines, np.int64), pa.int32()), pa.array(join(hashes, np.uint64).view(np.int64)), listed],
                                      names=["doc_id", "line", "hash", name])


def _listed(found: Lines, lines: pa.ListScalar, hashes: pa.ListScalar) -> np.ndarray:
    """Which lines of a text are in a list of line numbers and hashes. The id
    of a document may belong to several texts, so both have to fit."""
    return np.flatnonzero(np.isin(found.number, lines.values.to_numpy()) & np.isin(found.hash, hashes.values.to_numpy().view(np.uint64)))


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, line, hash) of every line with an equal or almost equal line
    before it; the order is document id, then line number."""
    docs = docs.where("doc_id is not null").select("doc_id", "text")

    def list_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Lines(text, min_words) for text in text_bytes(batch.column(1))]
            yield _rows(batch.column(0), [x.number for x in found], [x.hash for x in found], [x.halves().ravel() for x in found],
                        [4 * x.long for x in found], "halves")

    listed = staged(docs.mapInArrow(list_lines, "doc_id long, line int, hash long, halves array<long>"))
    place = F.struct("doc_id", "line")
    distinct = staged(listed.groupBy("hash").agg(F.min(place).alias("first"), F.min("halves").alias("halves")))

    # Lines that share a half with another line.
    keys = distinct.select("hash", F.explode(F.array_distinct("halves")).alias("half"))
    common = keys.groupBy("half").agg(F.min("hash").alias("a"), F.max("hash").alias("b")).where("a < b").select("half")
    chosen = (distinct.select("hash", "first").join(keys.join(common, "half").select("hash").distinct(), "hash")
              .groupBy(F.col("first.doc_id").alias("doc_id")).agg(F.collect_list(F.col("first.line")).alias("lines"), F.collect_list("hash").alias("hashes")))

    def make_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, hashes, keys, sizes = [], [], [], []
            for text, wanted, names in zip(text_bytes(batch.column(1)), batch.column(2), batch.column(3)):
                found = Lines(text, min_words)
                chosen = _listed(found, wanted, names)
                size, key = found.variants(chosen)
                lines.append(found.number[chosen])
                hashes.append(found.hash[chosen])
                keys.append(key)
                sizes.append(size)
            yield _rows(batch.column(0), lines, hashes, keys, sizes, "variants")

    made = (docs.join(broadcast_if_light(staged(chosen), "size(lines)"), "doc_id").select("doc_id", "text", "lines", "hashes")
            .mapInArrow(make_variants, "doc_id long, line int, hash long, variants array<long>"))
    made = staged(made.select("hash", place.alias("first"), F.posexplode("variants").alias("missing", "variant")))

    # One word replaced: the same variant with the same word missing.
    earliest = made.groupBy("variant", "missing").agg(F.min("first").alias("earliest"), F.max("first").alias("latest")).where("earliest < latest")
    replaced = made.join(earliest, ["variant", "missing"]).where("earliest < first").select("hash")
    # One word more: a variant that is itself a line. The later of the two goes.
    whole = distinct.where(F.size("halves") > 0).select(F.col("hash").alias("variant"), F.col("first").alias("other"))
    longer = made.join(whole, "variant").select(F.when(F.col("other") < F.col("first"), F.col("hash")).otherwise(F.col("variant")).alias("hash"))
    edited = replaced.union(longer).distinct().withColumn("edited", F.lit(True))

    again = distinct.select("hash", "first").join(edited, "hash", "left")
    return listed.select("doc_id", "line", "hash").join(again, "hash").where(F.col("edited") | (F.struct("doc_id", "line") > F.col("first"))).select("doc_id", "line", "hash")


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Documents without the lines that repeat an earlier one.

    Adds ``n_lines`` (0 for a NULL text) and ``n_dropped`` (replacing columns
    of these names); all other columns stay. Lines of fewer than ``min_words``
    words go only if they are exact copies, lines without words stay. Documents without an id keep all
    lines and lend none; rows that share an id and a line count as one place,
    so repeated rows stay whole.
    """
    docs = docs.drop("n_lines", "n_dropped")
    # While they are few, the repeated lines go to the texts, not the reverse.
    repeats = broadcast_if_light(staged(repeated_lines(docs, min_words).groupBy("doc_id").agg(
        F.collect_set("line").alias("_lines"), F.collect_set("hash").alias("_hashes"))), "size(_lines)")
    names = docs.columns
    text_at = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, dropped = [], [], []
            old = batch.column(text_at)
            for raw, text, lines, hashes in zip(old, text_bytes(old), batch.column("_lines"), batch.column("_hashes")):
                rows = text.tobytes().split(b"\n") if raw.is_valid else []
                counts.append(len(rows))
                gone = set()
                if lines.is_valid:
                    found = Lines(text, min_words)
                    gone = set(found.number[_listed(found, lines, hashes)].tolist())
                dropped.append(len(gone))
                texts.append(b"\n".join(row for i, row in enumerate(rows) if i not in gone).decode() if gone else raw.as_py())
            columns = [pa.array(texts, pa.string()) if i == text_at else batch.column(i) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())], names=[*names, "n_lines", "n_dropped"])

    return (docs.join(repeats, "doc_id", "left").select(*names, "_lines", "_hashes")
            .mapInArrow(run, docs.schema.add("n_lines", "long").add("n_dropped", "long")))


def line_dedup_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without repeated lines."""
    return drop_repeated_lines(read_documents(spark, tables_dir))
