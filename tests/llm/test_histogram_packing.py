"""Packing by the histogram of lengths: nothing lost, no padding, few cuts."""

import os
from itertools import combinations_with_replacement

import numpy as np
from tokenizers import Tokenizer

from postmood.llm import histogram_packing as packing

FOLDER = os.environ.get("TOKENIZER_DIR", "")


def check(lengths, capacity):
    """All tokens of all items lie in gapless sequences without padding."""
    pieces = packing.pack_lengths(np.array(lengths, dtype=np.int64), capacity)
    held = {}
    for item, start, length, sequence, offset in pieces.tolist():
        held.setdefault(("item", item), []).append((start, length))
        held.setdefault(("sequence", sequence), []).append((offset, length))
    sizes = {}
    for key, spans in held.items():
        spans.sort()
        ends = np.cumsum([length for _, length in spans]).tolist()
        assert min(length for _, length in spans) > 0 and [at for at, _ in spans] == [0, *ends[:-1]]
        sizes[key] = ends[-1]
    assert {i: sizes["item", i] for i in range(len(lengths))} == dict(enumerate(lengths))
    ends = [size for (kind, _), size in sizes.items() if kind == "sequence"]
    assert all(size == capacity or size & (size - 1) == 0 for size in ends)
    assert sum(size != capacity for size in ends) < capacity.bit_length()
    return len(pieces) - sum(-(-n // capacity) for n in lengths)


def test_every_token_is_placed_without_padding():
    rng = np.random.default_rng(4)
    for n in (1, 2, 30, 3000):
        for lengths in (rng.integers(1, 200, n), rng.lognormal(3, 1, n).astype(int) + 1, np.full(n, 41), np.full(n, 64), np.full(n, 200)):
            check(lengths.tolist(), 64)
    assert check([], 64) == 0


def test_few_documents_are_cut():
    lengths = np.random.default_rng(5).lognormal(5.5, 1, 20_000).astype(int) + 1
    assert check(lengths.tolist(), 1024) < 0.03 * len(lengths)


def test_recipes_and_counts():
    lengths = np.array([1, 5, 8, 11, 16, 22, 30, 31])
    want = {(0, *p) if len(p) == 2 else p for k in (2, 3) for p in combinations_with_replacement(lengths.tolist(), k) if sum(p) == 32}
    found = packing.recipes(lengths, 32)
    assert {tuple(r) for r in found.tolist()} == want and len(found) == len(want)
    # A histogram made of recipes is used up.
    true = np.random.default_rng(6).integers(0, 50, len(found))
    histogram = np.bincount(found.ravel(), np.repeat(true, 3), 33)
    histogram[0] = 0
    counts = packing.recipe_counts(found, histogram, 5000)
    left = histogram - np.bincount(found.ravel(), np.repeat(counts, 3), 33)
    assert counts.min() >= 0 and np.abs(left[1:]).max() < 2


def test_packed_documents(spark):
    texts = ["one text", "", None, "we'll don't  STOP <|endoftext|> é漢字 👩‍👩‍👧\n\n\t x ", "word " * 5000, "x" * 3000, "one text"]
    rows = [(i if i else None, t, 9) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").coalesce(1)
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    want = {i if i else None: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    for block in (packing.BLOCK_TOKENS, 100):
        got, places = {}, {}
        for r in sorted(packing.pack_documents(docs, f"{FOLDER}/byte_bpe_50k.tiktoken", block_tokens=block).collect(), key=lambda r: r.start):
            ids = np.frombuffer(r.ids, dtype="<u4").tolist()
            assert len(ids) == r.length and r.start == len(got.setdefault(r.doc_id, [])) and r.doc_tokens == len(want[r.doc_id])
            got[r.doc_id] += ids
            places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert got == want
        for spans in places.values():
            ends = np.cumsum([n for _, n in sorted(spans)]).tolist()
            assert [o for o, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert packing.pack_documents(docs.where("false"), f"{FOLDER}/byte_bpe_50k.tiktoken").count() == 0
