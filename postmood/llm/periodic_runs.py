"""Find passages that repeat themselves in place, and keep one copy of each.

A run is a stretch of consecutive words that repeats with a period and can't
be extended; looped templates, stuck crawlers and copied tables leave them.
Long periods are found with string synchronising sets: at scales 4, 8, 16 ...
positions are selected by hashes of the words around them, so that equal
surroundings always select alike. Two selected positions in a row with equal
surroundings propose their distance as a period, which is then verified and
extended word by word. Stretches with periods so short that nothing is
selected in them are known from the smaller scales, and the shortest periods
are compared directly. Time and memory grow with n log n for n words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.llm.words import mix

#: A run has at least this many words and this many repetitions.
MIN_WORDS = 24
MIN_REPEATS = 3
#: Periods up to this one are compared directly. Scales start at half of it.
SHORT_PERIOD = 8
#: Short texts are searched together, up to this many words.
WORDS_AT_ONCE = 1 << 17
_NEVER = np.uint64(2 ** 64 - 1)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of twice as many words, from those of both halves."""
    return mix(left * np.uint64(0xD6E8FEB86659FD93) ^ right)


def _stretches(same: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every stretch of at least ``least`` true values."""
    edges = np.flatnonzero(np.diff(same.astype(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= least
    return starts[long], ends[long]


def _short_periods(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, end, period) of every run with a period up to SHORT_PERIOD,
    however few words it has."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, min(SHORT_PERIOD, len(words) // MIN_REPEATS) + 1):
        starts, ends = _stretches(words[period:] == words[:-period], (MIN_REPEATS - 1) * period)
        for start, end in zip(starts.tolist(), (ends + period).tolist()):
            found.setdefault((start, end), period)  # multiples of a period come later
    return [(start, end, period) for (start, end), period in found.items()]


def _extended(words: np.ndarray, start: int, end: int, period: int) -> tuple[int, int] | None:
    """The whole stretch around [start, end) that has the period, or None if
    [start, end) itself doesn't have it."""
    if not np.array_equal(words[start:end - period], words[start + period:end]):
        return None
    step = period
    while end < len(words):
        differs = words[end:end + step] != words[end - period:end - period + len(words[end:end + step])]
        if differs.any():
            end += int(differs.argmax())
            break
        end, step = min(end + step, len(words)), 2 * step
    step = period
    while start > 0:
        low = max(start - step, 0)
        differs = (words[low:start] != words[low + period:start + period])[::-1]
        if differs.any():
            start -= int(differs.argmax())
            break
        start, step = low, 2 * step
    return start, end


def _selected(hashes: np.ndarray, scale: int) -> np.ndarray:
    """Positions whose own hash, or the one ``scale`` further on, is the least
    of those between."""
    least, width = hashes, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:-1], hashes[scale:])
    return np.flatnonzero((least != _NEVER) & ((hashes[:-scale] == least) | (hashes[scale:] == least)))


def _proposals(hashes: np.ndarray, double: np.ndarray, scale: int, runs: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Stretches that seem to have a period of 2 to 4 scales: one for each run
    that has such a period, and few others."""
    usable = hashes.copy()
    for start, end, period in runs:
        if 3 * period <= scale <= end - start:
            usable[start:end - scale + 1] = _NEVER
    selected = _selected(usable, scale)
    # Surroundings of 3 scales tell periods up to 3 scales, those of 4 the rest.
    for times in (3, 4):
        at = selected[selected < len(double) - (times - 2) * scale]
        around = _joined(double[at], (hashes if times == 3 else double)[at + 2 * scale])
        order = np.argsort(around, kind="stable")
        at, around = at[order], around[order]
        period = at[1:] - at[:-1]
        fits = (around[1:] == around[:-1]) & (period > (times - 1) * scale) & (period <= times * scale)
        at, period = at[:-1][fits], period[fits]
        order = np.lexsort((at, period))
        at, period = at[order], period[order]
        # Neighbours that overlap by a period lie in the same run.
        new = np.ones(len(at) + 1, dtype=bool)
        new[1:-1] = (period[1:] != period[:-1]) | (at[1:] - at[:-1] > times * scale)
        first, last = np.flatnonzero(new)[:-1], np.flatnonzero(new)[1:] - 1
        yield from zip(at[first].tolist(), (at[last] + period[last] + times * scale).tolist(), period[first].tolist())


def find_runs(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of every run of each text, by start and period.

    A text is an array of numbers from 0 on, equal for equal words. Texts are
    searched together, which is much faster for short ones."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    # The longest come first, so that each scale only looks at a first part.
    order = sorted((i for i, text in enumerate(texts) if len(text) >= MIN_WORDS), key=lambda i: -len(texts[i]))
    if not order:
        return found
    lengths = np.array([len(texts[i]) for i in order])
    begins = np.concatenate([[0], np.cumsum(lengths + 1)])
    words = np.empty(begins[-1], dtype=np.int64)
    for begin, i in zip(begins.tolist(), order):
        words[begin:begin + len(texts[i])] = texts[i]
    words[begins[1:] - 1] = -1 - np.arange(len(order))  # no run crosses these
    runs = _short_periods(words)
    # hashes[i] stands for the ``scale`` words from i on.
    hashes, scale = mix(words.astype(np.uint64)), 1
    while MIN_REPEATS * (2 * scale + 1) <= lengths[0]:
        double = _joined(hashes[:-scale], hashes[scale:])
        if 2 * scale >= SHORT_PERIOD:
            runs += [(*whole, period) for start, end, period in _proposals(hashes, double, scale, runs)
                     if (whole := _extended(words, start, end, period)) and whole[1] - whole[0] >= MIN_REPEATS * period]
        scale *= 2
        hashes = double[:begins[np.count_nonzero(lengths >= MIN_REPEATS * (2 * scale + 1))]]
    for start, end, period in sorted(set(runs)):
        if end - start >= MIN_WORDS:
            text = int(np.searchsorted(begins, start, side="right")) - 1
            found[order[text]].append((start - int(begins[text]), end - start, period))
    return found


def drop_repetitions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the runs of every text and keep the first period of each.

    One row per document: its id, ``n_words``, ``runs`` (start, length and
    period in words, by start and period) and ``text``, the words left, joined
    by single spaces. Words are separated by ASCII white space and compared
    byte by byte. NULL, empty and blank texts have no words. Repeated rows and
    NULL ids are kept; other columns are not passed on.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at, n_words = batch.column(0), 0, 0
            texts: list[list[bytes]] = []
            for i, text in enumerate(batch.column(1).cast(pa.large_binary())):
                texts.append((text.as_py() or b"").split())
                n_words += len(texts[-1])
                if i + 1 == len(ids) or n_words >= WORDS_AT_ONCE:
                    yield searched(ids[at:i + 1], texts)
                    texts, at, n_words = [], i + 1, 0

    def searched(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        numbers: dict[bytes, int] = {}
        runs = find_runs([np.array([numbers.setdefault(word, len(numbers)) for word in words], dtype=np.int64) for words in texts])
        left = []
        for words, found in zip(texts, runs):
            if found:
                dropped = np.zeros(len(words) + 1, dtype=np.int64)
                for start, length, period in found:
                    dropped[start + period] += 1
                    dropped[start + length] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(dropped[:-1]) == 0)]
            left.append(b" ".join(words))
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(map(len, texts), pa.int64()), pa.array(runs, run_type), pa.array(left, pa.binary()).cast(pa.string())],
            names=[id_col, "n_words", "runs", "text"])

    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {id_type}, n_words long, runs array<struct<start:long,length:long,period:long>>, text string")


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one with the most repetitions
    (the first of equals; NULLs without a run), and checksums of all runs and
    of the text that is left."""
    found = drop_repetitions(docs)
    most = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
