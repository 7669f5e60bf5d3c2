"""Stored report totals equal the full reports after every kind of load."""

import datetime as dt

from pyspark.sql import functions as F

from postmood.operators import loads
from postmood.plans import dashboard, report_totals


def rows(df):
    return sorted(map(str, df.collect()))


def equal_reports(spark, root, posts):
    """Both published reports equal the same reports over ``posts``."""
    shares = loads.read_stage(spark, f"{root}/sentiment_distribution")
    assert rows(shares) == rows(dashboard.sentiment_distribution(posts).select(*shares.columns))
    got, want = ({(r.period, r.community): r for r in df.collect()} for df in (
        loads.read_stage(spark, f"{root}/sentiment_over_time"), dashboard.sentiment_over_time(posts)))
    assert got.keys() == want.keys()
    for key, r in got.items():
        w = want[key]
        assert (r.n_posts, r.n_positive, r.n_neutral, r.n_negative) == (w.n_posts, w.n_positive, w.n_neutral, w.n_negative)
        assert abs(r.avg_sentiment - w.avg_sentiment) < 1.1e-4  # ties are rounded either way


def test_loads_outside_the_covered_days_are_not_counted(spark, tmp_path):
    columns = "created_at timestamp, etl_insert_date timestamp, community string, sentiment_score_flag string, sentiment_score decimal(5,2)"
    day = dt.datetime(2025, 5, 1)
    table = spark.createDataFrame([(None, day, None, "Neutral", None), (day, day + dt.timedelta(1), "a", "Neutral", None)], columns)
    totals = report_totals.keep_totals(table, [day.date()], str(tmp_path))
    assert [tuple(r) for r in totals.collect()] == [(None, None, "Neutral", 1, None)]
