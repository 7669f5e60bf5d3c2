"""Near-duplicate documents by the Jaccard similarity of their word shingles.

1. Every set of shingles gets a sketch: per register the smallest of its
   elements' exponential hash values, on a logarithmic scale (SetSketch).
   Texts with equal sets are one node from here on.
2. Bands of registers bring similar sets together. Each set is paired with
   the smallest one of its bucket, never with all of them, and a likelihood
   estimate from both sketches drops chance meetings. What hangs together
   forms loose groups, which hold all links.
3. Inside a loose group links are confirmed on the full sets. A search that
   goes from linked set to linked set finds the exact components and compares
   only with sets not reached yet. Groups too large for one task are compared
   in pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.llm import words as W
from postmood.llm.common import read_documents, staged, text_bytes
from postmood.llm.graph import connected_components
from postmood.operators.sizing import broadcast_if_small

SHINGLE_WORDS = 5
PERCENT = 80
#: 32 bands of 5 registers miss a pair at 80 percent once in 300,000 times.
BANDS, ROWS = 32, 5
REGISTERS = BANDS * ROWS
#: Ratio between the steps of the logarithmic scale.
STEP = 1.02
#: Estimates below this are chance meetings in a bucket.
CHANCE = 0.2
#: Shingles compared in one task: 32 MB of hashes.
BLOCK_SHINGLES = 4_000_000

_factors = W.mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
_shifts = W.mix(np.arange(REGISTERS + 1, 2 * REGISTERS + 1, dtype=np.uint64))


def shingles(text: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the distinct shingles of a text, A-Z lower-cased, sorted. A
    text with fewer words is one shingle, a text without words has none."""
    hashes = W.words(text, lower=True)[2]
    return np.unique(W.windows(hashes, min(size, max(len(hashes), 1))))


def sketch(elements: np.ndarray) -> np.ndarray:
    """Registers of a non-empty set; the sketch of a union is the elementwise
    maximum of the sketches."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(elements), 512):
        np.minimum(least, (elements[at:at + 512, None] * _factors + _shifts).min(axis=0), out=least)
    exponential = -np.log1p(-(least.astype(float) + 1) / 2.0 ** 64 * (1 - 1e-16))
    return np.clip(np.floor(1 - np.log(exponential) / np.log(STEP)), 0, 65535).astype("<u2")


def similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sets, given how many registers
    of the first sketch are larger, smaller and equal, and the sizes."""
    grid = np.linspace(0, 1, 51)[:, None]
    larger, smaller = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = a.shape[1] - larger - smaller
    share_a = size_a / (size_a + size_b)
    chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (STEP - 1) / STEP) / np.log(STEP)
    p, q = chance(share_a - (1 - share_a) * grid), chance((1 - share_a) - share_a * grid)
    likelihood = larger * np.log(p) + smaller * np.log(q) + equal * np.log(np.clip(1 - p - q, 1e-9, 1))
    return grid[likelihood.argmax(axis=0), 0]


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the stretches that start at ``starts``."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def links_within(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the sets of each component, found by going from linked
    set to linked set; no more links than sets.

    Two sets as alike as ``percent`` share one of their rarest shingles: of each
    set, those that are left when all but one of the shingles it must share are
    taken away. Only sets that meet there are compared in full.
    """
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    begins, of_set = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sets)), sizes)
    flat = flat[np.lexsort((flat, np.bincount(flat)[flat], of_set))]  # rare ones first
    rare = _spans(begins, sizes - -(-percent * sizes // 100) + 1)
    rare = rare[np.argsort(flat[rare], kind="stable")]
    shingle, owner = flat[rare], of_set[rare]  # the sets that have each shingle among their rarest
    own_rare = np.split(flat[np.sort(rare)], np.cumsum(np.bincount(of_set[rare], minlength=len(sets)))[:-1])
    bounds = np.searchsorted(shingle, np.arange(int(flat.max()) + 2))
    marked = np.zeros(len(bounds), dtype=np.int32)
    left, n_left, n_listed = np.ones(len(sets), dtype=bool), len(sets), len(sets)
    found = []
    for first in range(len(sets)):
        if not left[first]:
            continue
        left[first], reached = False, [first]
        n_left -= 1
        while reached and n_left:
            x = reached.pop()
            if n_left < 0.5 * n_listed:  # leave out what has been reached
                stay = left[owner]
                shingle, owner, n_listed = shingle[stay], owner[stay], n_left
                bounds = np.searchsorted(shingle, np.arange(len(marked)))
            lists = own_rare[x]
            near = owner[_spans(bounds[lists], bounds[lists + 1] - bounds[lists])]
            near = np.unique(near[left[near]])
            if not len(near):
                continue
            own = flat[begins[x]:begins[x] + sizes[x]]
            marked[own] = 1
            common = np.add.reduceat(marked[flat[_spans(begins[near], sizes[near])]], np.cumsum(sizes[near]) - sizes[near])
            marked[own] = 0
            near = near[100 * common >= percent * (sizes[near] + sizes[x] - common)].tolist()
            left[near] = False
            n_left -= len(near)
            found += [(x, y) for y in near]
            reached += near
    return found


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sizes, registers = [], [], []
            for text in text_bytes(batch.column(1)):
                elements = shingles(text, size)
                sizes.append(len(elements))
                names.append(_name(elements) if len(elements) else None)
                registers.append(sketch(elements).tobytes() if len(elements) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(registers, pa.binary())],
                                             names=["doc_id", "digest", "n_shingles", "name", "registers"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("digest")).mapInArrow(run, "doc_id long, digest long, n_shingles long, name long, registers binary")


def _name(elements: np.ndarray) -> int:
    """One number for a set: a hash of all its sorted elements."""
    order = W.powers(len(elements))[0][:len(elements)]
    return int(W.mix(np.array([np.sum(W.mix(elements) * order) + np.uint64(len(elements))], dtype=np.uint64)).view(np.int64)[0])


def _loose_links(sets: DataFrame) -> DataFrame:
    """Pairs of each set and the smallest one of each of its buckets, without
    those whose sketches say that they met by chance."""
    width = 2 * ROWS
    bands = sets.select("name", F.explode(F.array(*(
        F.xxhash64(F.lit(i), F.substring("registers", i * width + 1, width)) for i in range(BANDS)))).alias("band"))
    buckets = bands.groupBy("band").agg(F.min("name").alias("first"), F.max("name").alias("last")).where("first < last")
    pairs = bands.join(buckets.select("band", "first"), "band").where("name <> first").select("name", "first").distinct()
    other = sets.select(F.col("name").alias("first"), F.col("registers").alias("registers_b"), F.col("n_shingles").alias("size_b"))

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype="<u2").reshape(-1, REGISTERS) for c in ("registers", "registers_b"))
            near = similarity(a, b, *(batch.column(c).to_numpy() for c in ("n_shingles", "size_b"))) >= CHANCE
            yield batch.select(["name", "first"]).rename_columns(["a", "b"]).filter(pa.array(near))

    return pairs.join(sets, "name").join(other, "first").mapInArrow(estimate, "a long, b long")


def _confirmed_links(docs: DataFrame, sketches: DataFrame, groups: DataFrame, size: int, percent: int, block_shingles: int) -> DataFrame:
    """Links between the full sets of each loose group."""
    members = (sketches.where("name is not null").groupBy("name").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
               .join(groups, F.col("name") == F.col("node")).drop("node"))
    blocks = members.groupBy("component").agg(F.ceil(2 * F.sum("n_shingles") / block_shingles).alias("blocks"))
    members = staged(members.join(blocks, "component").select("doc_id", "name", "component", F.greatest("blocks", F.lit(1)).alias("blocks")))

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text, size) for text in text_bytes(batch.column("text"))]
            # An id may belong to several texts; only the one that gave the name counts.
            right = [len(s) > 0 and _name(s) == name for s, name in zip(sets, batch.column("name").to_pylist())]
            out = batch.select(["name", "component", "blocks"]).add_column(3, "elements", pa.array([s.tobytes() for s in sets], pa.binary()))
            yield out.filter(pa.array(right, pa.bool_()))

    full = (docs.join(broadcast_if_small(members), docs["doc_id"].eqNullSafe(members["doc_id"])).select("text", "name", "component", "blocks")
            .mapInArrow(sets_of, "name long, component long, blocks long, elements binary"))
    own = F.pmod(F.xxhash64("name"), F.col("blocks"))
    full = (full.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "name", "elements"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.group_by(["name"]).aggregate([("elements", "min")])  # repeated rows
        names = table.column("name").to_pylist()
        sets = [np.frombuffer(x.as_py(), dtype=np.uint64) for x in table.column("elements_min")]
        found = links_within(sets, percent)
        return pa.table({"a": pa.array([names[x] for x, _ in found], pa.int64()), "b": pa.array([names[y] for _, y in found], pa.int64())})

    return full.groupBy("component", "i", "j").applyInArrow(compare, "a long, b long")


def duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT,
                     block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """(doc_id, digest, n_shingles, component) of every row: documents with one
    component hang together by links of at least ``percent`` percent Jaccard
    similarity. ``digest`` is xxhash64 of the text, which tells the texts of one
    id apart. Texts without words have no component."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = staged(_sketches(docs, shingle_words))
    sets = sketches.where("name is not null").dropDuplicates(["name"]).select("name", "n_shingles", "registers")
    groups = connected_components(_loose_links(sets))
    links = _confirmed_links(docs, sketches, groups, shingle_words, percent, block_shingles)
    joined = connected_components(links)
    worded = sketches.where("name is not null").join(joined, F.col("name") == F.col("node"), "left")
    return (worded.select("doc_id", "digest", "n_shingles", F.coalesce("component", "name").alias("component"))
            .union(sketches.where("name is null").select("doc_id", "digest", "n_shingles", "name")))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT,
                    block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Component of every document under links of at least ``percent`` percent
    Jaccard similarity.

    Returns doc_id, n_shingles, component_id (smallest doc_id reachable) and
    kept (it is that document). Texts without words are alone. Rows are never
    merged: repeated rows all come back, rows with one id and several texts
    are judged text by text, and a NULL id takes part without naming a
    component unless all ids of it are NULL.
    """
    rows = duplicate_groups(docs, shingle_words, percent, block_shingles)
    worded = rows.where("component is not null").drop("digest")
    least = worded.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    alone = rows.where("component is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (worded.join(least, "component").select("doc_id", "n_shingles", "component_id").union(alone)
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))


def near_duplicates_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, on shingles of four words."""
    return near_duplicates(read_documents(spark, tables_dir), shingle_words=4)
