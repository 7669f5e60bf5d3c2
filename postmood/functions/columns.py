"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels and their thresholds: strictly above 0.5 is Positive, strictly
# below -0.5 is Negative, everything else (including NULL) is Neutral.
POSITIVE, NEUTRAL, NEGATIVE = "Positive", "Neutral", "Negative"
LABELS = (POSITIVE, NEUTRAL, NEGATIVE)
LABEL_THRESHOLD = 0.5

# Bodies must be longer than this many code points to be scored.
MIN_BODY_CHARS = 20

# Largest epoch second that a timestamp (64-bit microseconds) holds.
_MAX_EPOCH_SECONDS = 9_223_372_036_854


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def body_passes(text: str | Column, min_chars: int = MIN_BODY_CHARS) -> Column:
    """Non-NULL and longer than ``min_chars`` code points, counted untrimmed."""
    t = col_(text)
    return t.isNotNull() & (F.length(t) > F.lit(min_chars))


def sentiment_label(score: str | Column, threshold: float = LABEL_THRESHOLD) -> Column:
    """Positive above ``threshold``, Negative below its negation, else Neutral."""
    s = col_(score).cast("double")
    return (F.when(s > F.lit(threshold), F.lit(POSITIVE))
            .when(s < F.lit(-threshold), F.lit(NEGATIVE))
            .otherwise(F.lit(NEUTRAL)))


def to_money(c: str | Column) -> Column:
    """Two-decimal storage: decimal(5,2), half away from zero on the exact
    value; NULL where it has more than three digits before the point."""
    return col_(c).try_cast("decimal(5,2)")


def epoch_to_timestamp(c: str | Column) -> Column:
    """Timestamp of an epoch value's whole seconds, fraction dropped.

    NULL, NaN, infinite and out-of-range values give NULL.
    """
    x = col_(c).cast("double")
    whole = F.when(x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= F.lit(float(_MAX_EPOCH_SECONDS))),
                   x.cast("long"))
    return F.timestamp_seconds(whole)


def edited_timestamp(c: str | Column) -> Column:
    """Edit marker as landed to a timestamp.

    ``false``, zero and non-numbers give NULL, ``true`` gives epoch second 1,
    any other number the timestamp of its whole seconds.
    """
    text = F.lower(F.trim(col_(c)))
    number = F.when(text == F.lit("true"), F.lit(1.0)).otherwise(text.try_cast("double"))
    return F.when(number != F.lit(0.0), epoch_to_timestamp(number))


def flag_to_text(c: str | Column) -> Column:
    """Boolean stored as text: ``'1'`` for true, ``'0'`` for false."""
    return col_(c).cast("int").cast("string")




def pct(part: Column, whole: Column, digits: int = 2) -> Column:
    """``100 * part / whole`` rounded; NULL when ``whole`` is zero or NULL."""
    return F.round(F.lit(100.0) * part.cast("double") / F.nullif(whole, F.lit(0)).cast("double"), digits)


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def utc_date(c: str | Column) -> Column:
    return F.to_date(col_(c))


def iso_week_monday(c: str | Column) -> Column:
    """Monday (UTC) starting the ISO week of a timestamp."""
    return F.to_date(F.date_trunc("week", col_(c)))
