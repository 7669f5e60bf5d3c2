"""Corpus operators on small made-up rows, against direct statements of what
they return."""

import hashlib
import os
import re
import time

import numpy as np
import pytest

import corpus_pipeline
from postmood.llm import byte_bpe, licenses, line_dedup, lm_score, near_dedup, packing, pii, quality, substring_dedup, vector_search
from postmood.llm.word_tokens import word_tokenizer

FOLDER = os.environ.get("TOKENIZER_DIR", "")
WORD = re.compile(r"[^\x20\x09-\x0D]+")

BASE = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon"
ROWS = [
    (1, BASE),
    (2, BASE + " phi"),
    (2, "one id may stand for two texts, this being the second of them"),
    (3, BASE),
    (3, BASE),
    (4, None),
    (5, ""),
    (6, " \t\n "),
    (7, "short text"),
    (8, "Intro words of this text come first.\n" + BASE + "\nclosing line of some five words"),
    (9, "closing line of some six words\nopening part of some five words"),
    (None, BASE),
    (10, "long " * 3000 + "é漢字 👩‍👩‍👧 don't  stop\n\n" + "x" * 5000),
]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in ROWS], "doc_id long, text string, kept string, n_words int")


def empty(docs):
    return docs.where("false")


def test_packing_keeps_every_piece_and_leaves_no_gaps(docs):
    path = f"{FOLDER}/word_bpe_49k.json"
    rows = packing.pack_documents(docs, path, capacity=64).collect()
    tokenizer = word_tokenizer(path)
    assert sum(r.length for r in rows) == sum(len(tokenizer.exact.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in ROWS)
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in places.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert ends[-1] <= 64 and [o for o, _ in sorted(pieces)] == [0, *ends[:-1]]
    assert packing.pack_documents(empty(docs), path).count() == 0


def test_packing_in_several_rounds(spark):
    sizes = [(int(n),) for n in np.random.default_rng(1).integers(1, 101, 3000)]
    rows = packing.pack(spark.createDataFrame(sizes, "length long"), capacity=100, items_per_task=400).collect()
    filled = {}
    for r in rows:
        filled[r.sequence_id] = filled.get(r.sequence_id, 0) + r.length
    assert sorted((r.length,) for r in rows) == sorted(sizes)
    assert max(filled.values()) <= 100 and len(filled) <= 1.03 * sum(n for n, in sizes) / 100


def test_word_tokens_equal_the_library():
    tokenizer = word_tokenizer(f"{FOLDER}/word_bpe_49k.json")
    odd = ["", "we'll don't 'STOP !'s", "İstanbul ΟΔΟΣ ﬁ é ́x", "a b\x85c\x00d \x1c e", "日本 12345 <|endoftext|>", "x" * 400]
    for text in odd + [t for _, t in ROWS if t]:
        assert tokenizer.encode(text).tolist() == tokenizer.exact.encode(text, add_special_tokens=False).ids


def test_byte_bpe_round_trip_and_chunks(docs):
    path = f"{FOLDER}/byte_bpe_50k.tiktoken"
    for r in byte_bpe.encode_documents(docs, path).collect():
        assert r.n_tokens == len(r.ids)
    sums = sorted(r.decoded_sha256 for r in byte_bpe.encode_documents(docs, path, keep_ids=False).collect())
    assert sums == sorted(hashlib.sha256((t or "").encode()).hexdigest() for _, t in ROWS)
    tokenizer = byte_bpe.byte_tokenizer(path)
    for text in (t * 3 for _, t in ROWS if t):
        parts = np.concatenate(list(tokenizer.encode(text, chunk=50, overlap=8)))
        assert parts.tolist() == tokenizer.encoding.encode_ordinary(text)


def test_byte_bpe_of_very_long_blanks():
    tokenizer = byte_bpe.byte_tokenizer(f"{FOLDER}/byte_bpe_50k.tiktoken")
    for blank in (" ", "\n", " \n\t\u3000"):
        for text in ("word" + blank * 120_000 + "word x", blank * 150_000, "a b" + blank * 30_000 + "\nc" + blank * 130_000 + " d"):
            assert np.concatenate(list(tokenizer.encode(text))).tolist() == tokenizer.encoding.encode_ordinary(text)
        text = "a" + blank * 3_000_000 + "end"
        assert b"".join(tokenizer.decode(ids) for ids in tokenizer.encode(text)) == text.encode()


def test_near_duplicates_against_all_pairs(docs):
    def shingles(text):
        words = WORD.findall((text or "").lower())
        return frozenset(tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()

    sets, group = [shingles(t) for _, t in ROWS], list(range(len(ROWS)))
    for _ in ROWS:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    want = []
    for a, (i, _) in enumerate(ROWS):
        ids = [j for b, (j, _) in enumerate(ROWS) if group[b] == group[a] and j is not None]
        want.append((i, len(sets[a]), min(ids), i == min(ids) if i is not None else False))
    for block in (near_dedup.BLOCK_SHINGLES, 20):
        got = near_dedup.near_duplicates(docs, shingle_words=4, block_shingles=block).collect()
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert near_dedup.near_duplicates(empty(docs)).count() == 0


def test_links_within_a_loose_group():
    rng = np.random.default_rng(9)
    for n, letters, percent in ((1, 9, 80), (60, 12, 80), (200, 14, 60), (300, 11, 100), (150, 400, 80)):
        sets = [np.unique(rng.integers(0, letters, rng.integers(1, 12))).astype(np.uint64) for _ in range(n)]
        group = list(range(n))
        for _ in range(n):
            before = list(group)
            for a in range(n):
                for b in range(a):
                    common = len(np.intersect1d(sets[a], sets[b], assume_unique=True)) if group[a] != group[b] else 0
                    if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                        old, new = max(group[a], group[b]), min(group[a], group[b])
                        group = [new if g == old else g for g in group]
            if group == before:
                break
        got = list(range(n))
        for x, y in near_dedup.links_within(sets, percent):
            got = [min(got[x], got[y]) if g in (got[x], got[y]) else g for g in got]
        assert got == group


def test_many_sets_with_a_common_part_but_no_links():
    rng = np.random.default_rng(10)
    common = np.arange(60, dtype=np.uint64)
    sets = [np.concatenate([common, rng.integers(100, 2 ** 60, 40).astype(np.uint64)]) for _ in range(30_000)]
    start = time.monotonic()
    assert near_dedup.links_within(sets, 80) == []
    assert time.monotonic() - start < 60  # comparing all pairs would take minutes


def test_pipeline_keeps_one_near_duplicate_without_ids(spark):
    other = " ".join(reversed(BASE.split()))
    rows = [(1, BASE), (None, BASE), (None, other), (None, other), (None, "a text of its own that nothing else is like")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.near_duplicates(spark, table, "").collect()
    assert sorted((r.text, r.doc_id) for r in got) == sorted([rows[0][::-1], rows[2][::-1], rows[4][::-1]])


def test_substring_dedup_against_all_windows(docs):
    first = {}
    for i, text in ROWS:
        words = WORD.findall(text or "")
        for k in range(len(words) - 12 if i is not None else 0):
            window = tuple(words[k:k + 13])
            first[window] = min(first.get(window, i), i)
    want = []
    for i, text in ROWS:
        words = WORD.findall(text or "")
        gone = {k + j for k in range(len(words) - 12) if i is not None and first[tuple(words[k:k + 13])] < i for j in range(13)}
        want.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = [(r.doc_id, r.n_words, r.n_removed, r.text) for r in substring_dedup.drop_repeats(docs).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))
    assert substring_dedup.drop_repeats(empty(docs)).count() == 0


def test_line_dedup_drops_later_lines_one_word_apart(docs):
    got = {(r.doc_id, r.text) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert (1, BASE) in got and (2, "") in got and (3, "") in got and (None, BASE) in got and (4, None) in got
    assert (8, "Intro words of this text come first.\nclosing line of some five words") in got
    assert (9, "opening part of some five words") in got  # two words differ from document 8's
    assert line_dedup.drop_repeated_lines(empty(docs)).count() == 0


def test_line_dedup_of_short_lines_and_scripts_without_spaces(spark):
    rows = [(1, "All rights reserved.\n\nfour words are here\n版权所有\n今天天气很好我们去公园散步吧"),
            (2, "All rights reserved.\n\nfour words are there\n版权所无\n今天天气很好我们去公园跑步吧\n版权所有"),
            (3, "now four words are here\nnew")]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "\nfour words are there\n版权所无", 3: rows[2][1]}


def test_quality_measures_and_held_out_verdict(spark, docs):
    rng = np.random.default_rng(5)
    words = ["river", "stone", "walks", "under", "green", "light", "often", "seven", "paper", "hills"]
    clean = lambda: "\n".join(" ".join(rng.choice(words, 9)) + f" {rng.integers(1e9)}." for _ in range(6))
    junk = lambda: clean().replace(" ", "*** ").upper()
    made = [(i, clean() if i % 2 else junk(), i % 2) for i in range(200)]
    table = spark.createDataFrame(made, "doc_id long, text string, quality int")
    model = quality.train_line_model(table, table.where("doc_id < 120").select("doc_id", "quality"))
    held_out = quality.judge(table.where("doc_id >= 120"), model).collect()
    assert np.mean([r.kept == bool(r.quality) for r in held_out if not r.base_failed]) > 0.95
    rows = {r.doc_id: r for r in quality.judge(docs, quality.ALL_CONTENT).collect()}
    assert rows[4].n_words == 0 and rows[4].base_failed and not rows[4].kept
    assert rows[10].n_repeat_words == 3000 and rows[10].base_failed and rows[1].kept


def test_personal_data(spark):
    # Invented addresses, numbers and secrets.
    text = ("é a.b+c@mail.example.org, 10.0.0.255, 10.0.0.256, 4111 1111 1111 1111, 4111111111111112, +1 (555) 010-9999 "
            "IBAN GB82 WEST 1234 5698 7654 32 x password=abc123def456abc123 version abc123def456abc123")
    table = spark.createDataFrame([(text,), (None,), ("",), ("plain words",)], "text string")
    found = pii.find_pii(table).withColumn("masked", pii.masked(pii.F.col("text"), pii.F.col("pii"))).collect()
    assert [(s.kind, text[s.start:s.end]) for s in found[0].pii] == [
        ("email", "a.b+c@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
        ("iban", "GB82 WEST 1234 5698 7654 32"), ("secret", "abc123def456abc123")]
    assert found[0].masked.startswith("é [email], [ip], 10.0.0.256, [card], 4111111111111112, [phone] IBAN [iban] x password=[secret] version abc")
    assert [(r.pii, r.masked) for r in found[1:]] == [([], None), ([], ""), ([], "plain words")]


def test_long_and_prefixed_secrets(spark):
    # Invented secrets.
    made = ["a1B2" * 50, "sk-live_abc123def456", "ab/cd+12" * 5]
    table = spark.createDataFrame([(f"token = {secret} end",) for secret in made], "text string")
    assert [r.m for r in pii.find_pii(table).select(pii.masked(pii.F.col("text"), pii.F.col("pii")).alias("m")).collect()] == ["token = [secret] end"] * 3


def test_vector_search_against_all_scores(spark):
    rng = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(0, 1, (600, 8)) + rng.integers(0, 4, (600, 1)) * 5)]
    rows += [(600, rows[0][1]), (601, None), (602, [1.0, None]), (603, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in rows[:601]}
    want = [(q, k + 1, i, -s) for q in range(0, 601, 100)
            for k, (s, i) in enumerate(sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10])]
    assert sorted(map(tuple, vector_search.top_k(table, table.where("vec_id % 100 = 0"), max_queries=3).collect())) == want
    assert vector_search.top_k(table.where("false"), table.where("false")).count() == 0


def test_language_model_prefers_the_order_it_has_seen(spark, docs):
    seen = [(i, "the cat sat on the mat and the dog sat on the rug") for i in range(50)]
    table = spark.createDataFrame([*seen, (98, "mat the on sat cat the rug the on sat dog the and"), (99, None)], "doc_id long, text string")
    scores = {r.doc_id: r for r in lm_score.score(table, *lm_score.train(table)).collect()}
    assert scores[0].mean_log_prob > scores[98].mean_log_prob and scores[99].log_prob == 0 and scores[99].mean_log_prob is None
    assert lm_score.score(empty(docs), *lm_score.train(empty(docs))).count() == 0


def test_language_model_knows_rare_words(spark):
    # Invented words of six letters, each used a few times.
    made = ["".join("bdfgklmnprstvz"[i // 14 ** k % 14] + "aeiou"[i // 5 ** k % 5] for k in range(3)) for i in range(400)]
    table = spark.createDataFrame([(i, " ".join(made[i % 50 * 8:i % 50 * 8 + 8])) for i in range(200)], "doc_id long, text string")
    tried = spark.createDataFrame([(0, " ".join(made[:8])), (1, " ".join([*made[:4], "xyxyxy", *made[5:8]]))], "doc_id long, text string")
    scores = {r.doc_id: r.log_prob for r in lm_score.score(tried, *lm_score.train(table)).collect()}
    assert scores[0] > scores[1] + 1


def test_licenses_are_found_and_inherited(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "code"), ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."),
             ("a/y.py", None), ("z.py", "licensed plumber wanted"), ("a/own.py", "x = 1\nLicensed under CC BY-NC 4.0.\ny = 2"), (None, "text")]
    got = {r.path: (r.license, r.inherited_from) for r in licenses.license_scan(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", None), "a/b/COPYING": ("Apache-2.0", None), "a/b/c/x.py": ("Apache-2.0", "a/b/COPYING"),
                   "a/y.py": ("MIT", "a/LICENSE"), "z.py": (None, None), "a/own.py": ("CC-BY-NC-4.0", None)}


def test_commented_licenses_in_a_corpus_of_any_size():
    for lines in (10, 10 ** 4, 10 ** 8, 10 ** 12):
        for seen in (5, lines // 1000):
            counts = {t: seen for t in licenses.vocabulary(licenses.TEMPLATES)} | {t: lines // 20 for t in ("the", "of", "to", "and", "is", "this")}
            model = licenses.Templates(counts, lines, licenses.TEMPLATES)
            for line, name in (("# Released under the MIT License.", "MIT"), (" * Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
                               ("// Frobnicator: released under the MIT License.", "MIT")):
                _, cosine, found = model.best(licenses._terms(line))
                assert found == name and cosine >= licenses.MIN_COSINE


def test_wrapped_licenses(spark):
    gpl = """/* frob.c
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 */
int main() { return 0; }"""
    bsd = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions
# are met:
import os"""
    files = [("gpl2.c", gpl), ("gpl3.c", gpl.replace("version 2", "version 3")), ("bsd.py", bsd), ("x.py", "import os\n" * 300),
             ("COPYING", "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nEveryone is permitted to copy.")]
    files += [(f"other/{i}", "some line of prose about the software\n" * 20) for i in range(20)]
    got = {r.path: r.license for r in licenses.own_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"gpl2.c": "GPL-2.0", "gpl3.c": "GPL-3.0", "bsd.py": "BSD-3-Clause", "COPYING": "GPL-3.0"}


def test_licenses_that_differ_in_a_few_words(spark):
    # Each licence's own notices, wrapped and commented as in source files.
    wrap = lambda text: "\n".join("# " + " ".join(text.split()[i:i + 11]) for i in range(0, len(text.split()), 11))
    files = [(f"{name}/{i}.py", f"import os\n{wrap(text)}\nprint(1)") for name, texts in licenses.TEMPLATES.items() for i, text in enumerate(texts)]
    files += [(f"prose/{i}", "some line of prose about the software and the public\n" * 20) for i in range(200)]
    files.append(("unclear.py", "This work is licensed under the GNU General Public License."))
    got = {r.path: r.license for r in licenses.own_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {path: path.split("/")[0] for path, _ in files if path.endswith(".py") and path != "unclear.py"}


def test_own_license_templates(spark):
    # An invented licence without any of the usual words.
    own = {"House": ["Guests of the house might bake these cookies whenever they like."]}
    files = [("a", "x = 1\n// Guests of the house might bake\n// these cookies whenever they like."), ("b", "the house of the guests")]
    assert [(r.path, r.license) for r in licenses.own_licenses(spark.createDataFrame(files, "path string, text string"), own).collect()] == [("a", "House")]
