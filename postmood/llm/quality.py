"""Quality rules: keep documents that are mostly content.

Fixed rules reject texts that are very short or repeat themselves. For the
rest, a linear-chain conditional random field labels the sequence of lines
as content or boilerplate (Viterbi decoding), and the share of words in
content lines decides.

The field is trained on labelled documents. Their labels say whether a
document is good, not which of its lines are, so training starts from "all
lines of a bad document are boilerplate" and then alternates between fitting
and relabelling the lines of bad documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from postmood.llm import words as W
from postmood.llm.common import read_documents, text_bytes

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: Least share of words in content lines.
MIN_CONTENT = 0.5
#: Labelled documents used for training, per class.
TRAINING_DOCUMENTS = 800

SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_byte = np.arange(256)
_is_char = (_byte & 0xC0) != 0x80  # first byte of a code point
_is_symbol = np.isin(_byte, list(SYMBOLS))
_in_word = _is_char & ~W.IS_SPACE
# Two counters in one sum each: characters of words | symbols, capitals | exclamation marks.
_COUNT_A = (_in_word + (_is_symbol.astype(np.uint64) << np.uint64(32))).astype(np.uint64)
_COUNT_B = (((_byte >= ord("A")) & (_byte <= ord("Z"))) + ((_byte == ord("!")).astype(np.uint64) << np.uint64(32))).astype(np.uint64)
N_FEATURES = 7


def measure(text: np.ndarray) -> tuple[tuple[int, ...], np.ndarray, np.ndarray]:
    """The base measures of a text; features and word count of each line that
    has a word."""
    starts, _, hashes = W.words(text)
    n_words = len(starts)
    runs = W.windows(hashes, 5)
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    repeated = W.covered(np.flatnonzero(times[which] > 1), 5, n_words)

    seen: set[bytes] = set()
    copies = []
    for line in text.tobytes().split(b"\n"):
        copies.append(line in seen)
        seen.add(line)

    bounds = np.concatenate([[0], np.flatnonzero(text == 0x0A) + 1, [len(text)]])
    first_word = np.searchsorted(starts, bounds)
    per_line = np.diff(first_word)
    full = per_line > 0
    sums = np.zeros((2, len(text) + 1), dtype=np.uint64)
    np.cumsum(_COUNT_A[text], out=sums[0, 1:])
    np.cumsum(_COUNT_B[text], out=sums[1, 1:])
    counts = np.diff(sums[:, bounds])[:, full]
    chars, capitals = (counts & np.uint64(0xFFFFFFFF)).astype(float)
    symbols, shouts = (counts >> np.uint64(32)).astype(float)
    repeats = np.diff(np.concatenate([[0], np.cumsum(repeated)])[first_word])[full]
    in_line = per_line[full]
    copies = np.array(copies)[full]

    features = np.ones((len(in_line), N_FEATURES))
    features[:, 1] = np.minimum(symbols / in_line, 2)
    features[:, 2] = capitals / np.maximum(chars, 1)
    features[:, 3] = np.minimum(shouts / in_line, 2)
    features[:, 4] = repeats / in_line
    features[:, 5] = copies
    features[:, 6] = in_line < 3
    base = (n_words, int(chars.sum()), int(np.count_nonzero(_is_symbol[text])), int(copies.sum()), int(repeated.sum()))
    return base, features, in_line


@dataclass(frozen=True)
class LineModel:
    """Linear-chain field over two labels, 0 boilerplate and 1 content."""

    weights: np.ndarray  # of the features, in favour of content
    moves: np.ndarray  # 2 x 2, from the label of one line to the next

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The most likely labels of a sequence of lines (Viterbi)."""
        (a00, a01), (a10, a11) = self.moves.tolist()
        junk, content, back = 0.0, 0.0, []
        for i, score in enumerate((features @ self.weights).tolist()):
            if i:
                to_junk, to_content = a10 + content > a00 + junk, a11 + content > a01 + junk
                back.append((to_junk, to_content))
                junk, content = (a10 + content if to_junk else a00 + junk), (a11 + content if to_content else a01 + junk)
            content += score
        labels = [content >= junk]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return np.array(labels[::-1][:len(features)], dtype=bool)


#: Without labelled documents of both kinds, every line counts as content.
ALL_CONTENT = LineModel(np.eye(N_FEATURES)[0], np.zeros((2, 2)))


def fit(sequences: list[np.ndarray], labels: list[np.ndarray], steps: int = 60, rate: float = 0.3,
        decay: float = 1e-3, length: int = 32) -> LineModel:
    """Maximum likelihood by gradient ascent; long sequences are cut into
    parts of ``length`` lines for training."""
    parts = [(x[i:i + length], y[i:i + length]) for x, y in zip(sequences, labels) for i in range(0, len(x), length)]
    x = np.zeros((length, len(parts), N_FEATURES))
    y = np.zeros((length, len(parts)), dtype=int)
    there = np.zeros((length, len(parts)), dtype=bool)
    for k, (features, label) in enumerate(parts):
        x[:len(features), k], y[:len(features), k], there[:len(features), k] = features, label, True
    pairs = there[1:] & there[:-1]
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:-1][pairs], y[1:][pairs]), 1)

    theta, speed, size = np.zeros(N_FEATURES + 4), np.zeros(N_FEATURES + 4), np.zeros(N_FEATURES + 4)
    for step in range(1, steps + 1):
        w, moves = theta[:N_FEATURES], theta[N_FEATURES:].reshape(2, 2)
        local = np.stack([np.zeros(x.shape[:2]), x @ w], axis=-1)
        ahead, behind = local.copy(), np.zeros_like(local)
        for t in range(1, length):
            move = np.logaddexp(ahead[t - 1, :, 0, None] + moves[0], ahead[t - 1, :, 1, None] + moves[1])
            ahead[t] += move
            back = length - 1 - t
            coming = local[back + 1] + behind[back + 1]
            move = np.logaddexp(moves[:, 0] + coming[:, :1], moves[:, 1] + coming[:, 1:])
            behind[back] = np.where(there[back + 1][:, None], move, 0)
        total = np.logaddexp(*np.moveaxis(ahead + behind, -1, 0))
        content = np.exp((ahead + behind)[..., 1] - total)
        joint = np.exp(ahead[:-1, :, :, None] + moves + (local + behind)[1:, :, None, :] - total[1:, :, None, None])
        slope = np.concatenate([np.einsum("tk,tkf->f", (y - content) * there, x),
                                (seen - joint[pairs].sum(axis=0)).ravel()]) / there.sum() - decay * theta
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope ** 2
        theta = theta + rate * (speed / (1 - 0.9 ** step)) / (np.sqrt(size / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(theta[:N_FEATURES], theta[N_FEATURES:].reshape(2, 2))


def train_line_model(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS,
                     rounds: int = 3) -> LineModel:
    """Fit the field on up to ``max_documents`` labelled documents per class,
    chosen by a hash of their id. ``labels`` has doc_id and quality (0 or 1);
    a document labelled both ways counts as bad."""
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    order = F.xxhash64(F.col("doc_id"))
    chosen = [known.where(F.col("quality") == q).orderBy(order).limit(max_documents) for q in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")

    def features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = [measure(text)[1].ravel() for text in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(flat, pa.list_(pa.float64()))], names=["doc_id", "quality", "features"])

    found = sample.mapInArrow(features_of, sample.select("doc_id", "quality").schema.add("features", ArrayType(DoubleType()))).toArrow().sort_by("doc_id")
    pairs = [(q, np.array(x).reshape(-1, N_FEATURES)) for q, x in zip(found["quality"].to_pylist(), found["features"].to_pylist()) if x]
    if {q for q, _ in pairs} != {0, 1}:
        return ALL_CONTENT
    sequences = [x for _, x in pairs]
    lines = [np.full(len(x), bool(q)) for q, x in pairs]
    model = fit(sequences, lines)
    for _ in range(rounds - 1):
        for k, (quality, x) in enumerate(pairs):
            if not quality:
                lines[k] = model.decode(x)
                lines[k][np.argmin(x @ model.weights)] = False  # something must be wrong with it
        model = fit(sequences, lines)
    return model


def judge(docs: DataFrame, model: LineModel, keep_text: bool = True) -> DataFrame:
    """Measure every document and decide whether it is kept.

    Adds the base measures, ``base_failed``, ``content_share`` and ``kept`` to
    the rows (replacing columns of these names); a NULL text has no words.
    Without ``keep_text`` the text column is left out of the result.
    """
    new = ["base_failed", "content_share", "kept"]
    docs = docs.drop(*MEASURES, *new)
    names = [c for c in docs.columns if keep_text or c != "text"]
    schema = docs.select(*names).schema
    for name in MEASURES:
        schema = schema.add(name, "long")
    schema = schema.add("base_failed", "boolean").add("content_share", "double").add("kept", "boolean")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in text_bytes(batch.column("text")):
                base, features, in_line = measure(text)
                n_words, n_repeat = base[0], base[-1]
                failed = n_words < MIN_WORDS or 100 * n_repeat > MAX_REPEAT_PERCENT * n_words
                share = float(in_line[model.decode(features)].sum()) / n_words if n_words else 0.0
                rows.append((*base, failed, share, not failed and share >= MIN_CONTENT))
            columns = list(zip(*rows)) or [()] * (len(MEASURES) + 3)
            types = [pa.int64()] * len(MEASURES) + [pa.bool_(), pa.float64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in names] + [pa.array(c, t) for c, t in zip(columns, types)], names=[*names, *MEASURES, *new])

    return docs.mapInArrow(run, schema)


def quality_rules_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_documents(spark, tables_dir)
    model = train_line_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return judge(docs, model, keep_text=False).select("doc_id", *MEASURES, "base_failed", "kept", "content_share")
