"""Fast token ids for a word-level BPE vocabulary file.

The vocabulary is a ``tokenizers`` JSON file whose merges mark the end of a
word. ``tokenizers`` encodes long corpora slowly, so the same merges are given
to ``tiktoken``: the text is normalised, cut into words with array operations
on its code points, and every word is closed with one space, which stands for
the end-of-word mark. The ids equal those of ``tokenizers`` without special
tokens; the tests compare both on mixed scripts and odd characters.
"""

from __future__ import annotations

import functools
import json

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

SUFFIX = "</w>"
SPACE, LETTER, DIGIT, OTHER = range(4)
#: Below this code point, text is in normal form and lower-cased alike everywhere.
SIMPLE = 0x250


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies:
    printable bytes stand for themselves, the others follow from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in set(plain))
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _kinds() -> np.ndarray:
    """Kind of every code point: white space, letter, digit or other."""
    kinds = np.full(0x110000, OTHER, dtype=np.uint8)
    points = np.arange(0x110000, dtype="<u4")
    everything = points[(points < 0xD800) | (points >= 0xE000)].tobytes().decode("utf-32-le")
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+")):
        for run in regex.finditer(pattern, everything):
            first = ord(run[0][0])
            last = ord(run[0][-1])
            kinds[first:last + 1] = kind
    return kinds


class WordTokenizer:
    """Token ids of texts, as ``tokenizers`` gives them without special tokens."""

    def __init__(self, path: str):
        self.exact = Tokenizer.from_file(path)
        self.exact.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, letters = spec["model"]["vocab"], _byte_letters()

        def raw(token: str) -> bytes:
            body = token.removesuffix(SUFFIX)
            return bytes(letters[c] for c in body) + b" " * (body != token)

        # Rank order is merge order. A word's last byte carries the end mark
        # from the start, so these pairs come first, then bytes, then merges.
        singles = [c for c in letters if c in vocab]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        ranks: dict[bytes, int] = {}
        ids: list[int] = []
        for token in [*(c + SUFFIX for c in singles), *singles, *("".join(p) for p in pairs)]:
            if ranks.setdefault(raw(token), len(ids)) == len(ids):
                ids.append(vocab[token])
        self.merger = tiktoken.Encoding("words", pat_str=r"[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.ids = np.array(ids, dtype="<u4")
        self.kinds = _kinds()

    def _words(self, text: str) -> str:
        """The words of a text, each followed by one space. A word is a run of
        letters, one digit, a run of other characters, or one of the endings
        's 't 'm 'd 're 've 'll."""
        points = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
        if int(points.max(initial=0)) < SIMPLE:
            text = text.lower()
        else:
            text = self.exact.normalizer.normalize_str(text)
        points = np.frombuffer((text + "  ").encode("utf-32-le"), dtype="<u4")
        kinds = self.kinds[points]
        # ends[i]: a word ends after character i
        ends = (kinds[:-1] != kinds[1:]) | (kinds[:-1] == DIGIT)
        marks = np.flatnonzero(points[:-2] == ord("'"))
        marks = marks[(marks == 0) | (kinds[marks - 1] != OTHER)]
        if len(marks):
            one, two = points[marks + 1], points[marks + 2]
            single = np.isin(one, [ord(c) for c in "stmd"])
            double = ((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))) | ((one == ord("l")) & (two == ord("l")))
            ends[marks[single | double]] = False
            ends[marks[single] + 1] = True
            ends[marks[double] + 2] = True
        solid = kinds[:-1] != SPACE
        ends &= solid
        # Keep the solid characters and put a space behind each end.
        place = np.cumsum(solid.astype(np.int32) + ends) - 1
        out = np.full(int(place[-1]) + 1, ord(" "), dtype="<u4")
        out[(place - ends)[solid]] = points[:-1][solid]
        return out.tobytes().decode("utf-32-le")

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, as little-endian unsigned 32-bit integers."""
        return self.ids[self.merger.encode_ordinary(self._words(text))]


@functools.lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker."""
    return WordTokenizer(path)
