"""Mood changes on small tables whose outcome is known."""

import datetime as dt

import pytest

from postmood.plans import mood_changes


def posts(spark, rows):
    return spark.createDataFrame(rows, "community string, created_at timestamp, score double").selectExpr(
        "community", "created_at", "cast(score as decimal(5,2)) as sentiment_score")


def test_effects_sum_to_the_change_across_months_without_posts(spark):
    january, april = dt.datetime(2025, 1, 5), dt.datetime(2025, 4, 30)
    table = posts(spark, [("a", january, 0.5), ("a", january, 0.1), ("b", january, -0.4), ("gone", january, 0.9),
                          ("a", april, 0.2), ("b", april, -0.8), ("b", april, 0.0), (None, april, 1.0), ("a", None, -1.0)])
    rows = mood_changes.sentiment_change_drivers(table).collect()
    assert {(r.month, r.community, r.n_before, r.n_after) for r in rows} == {
        (dt.date(2025, 4, 1), *r) for r in [("a", 2, 1), ("b", 1, 2), ("gone", 1, 0), (None, 0, 1)]}
    assert sum(r.mood_effect + r.mix_effect for r in rows) == pytest.approx(0.4 / 4 - 1.1 / 4)
    assert all(r.mood_effect == 0 for r in rows if r.community in ("gone", None))


def test_earliest_of_equally_strong_days(spark):
    day = lambda n: dt.datetime(2025, 3, n)
    # Up for the middle third only: both edges split equally well.
    hump = [("hump", day(n), 0.3 if n == 2 else 0.0) for n in (1, 2, 3) for _ in range(10)]
    flat = [("flat", day(n), 0.3) for n in (1, 2) for _ in range(10)]
    few = [("few", day(n), n / 10) for n in (1, 2) for _ in range(9)]
    found = mood_changes.lasting_mood_change(posts(spark, hump + flat + few)).collect()
    assert [(r.community, r.change_day, r.n_before, r.n_after) for r in found] == [("hump", dt.date(2025, 3, 2), 10, 20)]
    assert found[0].strength == pytest.approx(0.25)


def test_empty_table(spark):
    table = posts(spark, [])
    assert mood_changes.sentiment_change_drivers(table).count() == mood_changes.lasting_mood_change(table).count() == 0
