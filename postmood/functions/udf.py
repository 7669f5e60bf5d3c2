"""Apply a caller-supplied per-text sentiment function as a column.

For users who have another scoring library: the function is built once per
task by a factory (so a model is loaded once, not per row) and applied to
Arrow batches through an iterator pandas UDF. NULL text and NaN results
give NULL.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TextScorer = Callable[[str], float]
ScorerFactory = Callable[[], TextScorer]


def scorer_column(factory: ScorerFactory, text: str | Column) -> Column:
    """A float column computed by the scorer ``factory()`` on every text."""

    @F.pandas_udf("float")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fn = factory()

        def one(t):
            if t is None or (isinstance(t, float) and math.isnan(t)):
                return None
            v = fn(t)
            return None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)

        for batch in batches:
            yield batch.map(one).astype("float32")

    return score(F.col(text) if isinstance(text, str) else text)


def apply_scorer(df: DataFrame, text: str, factory: ScorerFactory, out: str = "sentiment_score") -> DataFrame:
    return df.withColumn(out, scorer_column(factory, text))


def lexicon_file_factory(lexicon_path: str, alpha: float = 15.0) -> ScorerFactory:
    """A plain lexicon scorer loaded inside each task from a Parquet lexicon.

    Sum of the valences of the lower-cased, white-space-split tokens (outer
    punctuation stripped), normalized as ``s / sqrt(s^2 + alpha)``. No rule
    heuristics: it stands in for a caller's own function.
    """
    def factory() -> TextScorer:
        import string

        import pyarrow.fs as pafs
        import pyarrow.parquet as pq
        # The path may name any file system pyarrow can reach (local, HDFS,
        # object stores); each task reads the small lexicon once.
        fs, where = pafs.FileSystem.from_uri(lexicon_path if "://" in lexicon_path
                                             else "file://" + lexicon_path.replace("file:", ""))
        table = pq.read_table(where, columns=["token", "valence"], filesystem=fs)
        valence = dict(zip(table.column("token").to_pylist(), table.column("valence").to_pylist()))

        def fn(text: str) -> float:
            s = 0.0
            for tok in text.split():
                stripped = tok.strip(string.punctuation)
                word = (tok if len(stripped) <= 2 else stripped).lower()
                s += valence.get(word, 0.0) or 0.0
            return round(s / math.sqrt(s * s + alpha), 4)

        return fn

    return factory
