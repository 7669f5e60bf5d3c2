"""Sentiment analytics for forum posts, built on Spark DataFrames.

The library ingests post listings, keeps the first version of every post in
an append-only raw table, scores post bodies with a lexicon-and-rules
sentiment model expressed as DataFrame operations, labels them Positive,
Neutral or Negative, appends them to an analytics table, and reports on the
result.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
