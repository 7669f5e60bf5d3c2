"""Repeated passages within a text, against a search over all periods."""

import hashlib
import re

import numpy as np

from postmood.llm import periodic_runs


def all_runs(words):
    """Every run, by trying each period at each place."""
    n, found = len(words), {}
    for period in range(1, n // 3 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end - start >= 2 * period:
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((s, e - s, p) for (s, e), p in found.items() if e - s >= 24)


def made_texts():
    rng = np.random.default_rng(3)
    for size in (0, 5, 24, 25, 60, 100, 333, 700):
        for letters in (1, 2, 3, 40):
            yield rng.integers(0, letters, size)
            for _ in range(6):  # planted periods, some broken or inside one another
                words = rng.integers(0, letters, size)
                for _ in range(int(rng.integers(1, 4))):
                    if size < 24:
                        continue
                    at, period = int(rng.integers(0, size - 10)), int(rng.integers(1, size // 3 + 2))
                    length = int(rng.integers(period, size))
                    span = np.arange(at, min(at + length, size))
                    words[span] = words[at + (span - at) % period]
                yield words
    a, b = [0], [0, 1]
    while len(b) < 900:  # the Fibonacci word is full of runs
        a, b = b, b + a
    yield np.array(b)


def test_runs_equal_a_search_over_all_periods():
    texts = list(made_texts())
    want = [all_runs(words.tolist()) for words in texts]
    assert sum(map(len, want)) > 150
    assert periodic_runs.find_runs(texts) == want
    assert [periodic_runs.find_runs([words])[0] for words in texts] == want


def test_report_on_odd_rows(spark):
    loop = "one two three four five six seven eight nine"
    rows = [(1, f"intro {' '.join([loop] * 4)} one two end"), (1, "Same  id\nand no run"), (2, None), (3, ""), (4, " \t\n"),
            (None, "ha " * 30), (5, "é漢字 x y " * 20), (6, " ".join(f"w{i}" for i in range(30000)) + " z" * 100)]
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in rows], "doc_id long, text string, runs int, n_words string")
    left = {1: f"intro {loop} end", None: "ha", 5: "é漢字 x y", 6: " ".join(f"w{i}" for i in range(30000)) + " z"}
    got = periodic_runs.repetition_report(docs).collect()
    assert len(got) == len(rows)
    assert sorted(r.n_runs for r in got) == [0] * 4 + [1] * 4
    sums = {(r.doc_id, r.collapsed_sha256) for r in got}
    for i, text in rows:
        want = left[i] if i in left and text != rows[1][1] else " ".join(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert (i, hashlib.sha256(want.encode()).hexdigest()) in sums
    first = next(r for r in got if r.doc_id == 1 and r.n_runs)
    assert (first.start, first.length, first.period, first.exponent_milli) == (1, 38, 9, 4222)
    assert first.runs_sha256 == hashlib.sha256(b"1,38,9\n").hexdigest()
    none = next(r for r in got if r.doc_id == 3)
    assert (none.start, none.length, none.period, none.exponent_milli, none.runs_sha256) == (None, None, None, None, hashlib.sha256(b"").hexdigest())
    assert periodic_runs.repetition_report(docs.where("false")).count() == 0
