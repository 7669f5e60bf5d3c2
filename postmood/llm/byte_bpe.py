"""Byte-level BPE: encode whole texts to token ids and decode them again.

A long text is pre-tokenised in overlapping chunks, each from wherever it
happens to begin. Inside an overlap the boundaries of both chunks soon fall
together, and from there on they stay together, so the text is cut at the
first shared boundary and every piece is encoded by itself. Memory follows
the chunk, not the text. Decoding joins the raw bytes of the tokens.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from postmood.llm.common import read_documents

#: Pre-token pattern of the vocabulary: contractions, then runs of letters,
#: digits or other characters with one leading space, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 16
OVERLAP = 1 << 9
#: The pattern looks ahead of white space, which the encoder can't do for very
#: long runs; from this length on they are encoded by themselves.
LONG_BLANK = 100_000


class ByteTokenizer:
    """Encoder and decoder over a file of ranks (base64 token, rank)."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.blank_encoding = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
        self.pattern = regex.compile(PATTERN)
        self.long_blank = regex.compile(r"\s{%d,}+" % LONG_BLANK)

    def _cuts(self, text: str, start: int, end: int) -> set[int]:
        """Boundaries of the pre-tokens found from ``start`` on, up to ``end``,
        where the character before is no white space: what follows can't
        change the pre-token that ends there."""
        return {m.start() for m in self.pattern.finditer(text, start, end)
                if m.start() > start and not text[m.start() - 1].isspace()}

    def pieces(self, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> Iterator[str]:
        """The text in pieces that encode like the whole."""
        done, at = 0, chunk
        while at < len(text):
            # This chunk is pre-tokenised from its true start, the next one
            # from inside; the last pre-token of each may be cut off.
            reach = min(at + overlap, len(text))
            shared = self._cuts(text, done, reach) & self._cuts(text, at, reach)
            if not shared:  # one pre-token spans the overlap: the chunk grows
                at += overlap
                overlap *= 2
                continue
            cut = min(shared)
            yield text[done:cut]
            done, at = cut, cut + chunk
        yield text[done:]

    def encode(self, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> Iterator[np.ndarray]:
        """Token ids piece by piece, as little-endian unsigned 32-bit integers."""
        for piece in self.pieces(text, chunk, overlap) if len(text) > chunk else (text,):
            at = 0
            for blank in self.long_blank.finditer(piece) if len(piece) >= LONG_BLANK else ():
                # The last character of a run goes with the word that follows.
                end = blank.end() - (blank.end() < len(piece))
                yield np.array(self.encoding.encode_ordinary(piece[at:blank.start()]), dtype="<u4")
                yield np.array(self.blank_encoding.encode_ordinary(piece[blank.start():end]), dtype="<u4")
                at = end
            yield np.array(self.encoding.encode_ordinary(piece[at:]), dtype="<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return self.encoding.decode_bytes(ids.tolist())


@functools.lru_cache(maxsize=2)
def byte_tokenizer(path: str) -> ByteTokenizer:
    """One tokenizer per Python worker."""
    return ByteTokenizer(path)


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                     keep_ids: bool = True) -> DataFrame:
    """Encode every text and decode it again.

    Returns the document id, the number of tokens, SHA-256 of the ids and of
    the decoded bytes, and with ``keep_ids`` the ids themselves. A NULL text
    counts as empty and has no tokens; rows are neither merged nor dropped.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    columns = f"`{id_col}` {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(ranks_path)
        for batch in batches:
            counts, of_ids, of_bytes, kept = [], [], [], []
            for text in batch.column(1):
                n, ids_sum, bytes_sum, parts = 0, hashlib.sha256(), hashlib.sha256(), []
                for ids in tokenizer.encode(text.as_py() or ""):
                    n += len(ids)
                    ids_sum.update(ids.tobytes())
                    bytes_sum.update(tokenizer.decode(ids))
                    if keep_ids:
                        parts.append(ids)
                counts.append(n)
                of_ids.append(ids_sum.hexdigest())
                of_bytes.append(bytes_sum.hexdigest())
                if keep_ids:
                    kept.append(np.concatenate(parts).astype(np.int32))
            arrays = [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())]
            names = [id_col, "n_tokens", "ids_sha256", "decoded_sha256"]
            if keep_ids:
                arrays, names = [*arrays, pa.array(kept, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return docs.select(id_col, text_col).mapInArrow(run, columns + (", ids array<int>" if keep_ids else ""))


def encoded_documents_at(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and checksums of all documents, encoded and decoded."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_documents(read_documents(spark, tables_dir), f"{folder}/byte_bpe_50k.tiktoken", keep_ids=False)
