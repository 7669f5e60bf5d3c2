"""Ingest operators on small hand-made rows, odd rows included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from postmood import schemas
from postmood.functions import columns as fc
from postmood.operators import ingest

T0 = dt.datetime(2025, 3, 1, 2, 0, 0, 123456)


def listing(spark, rows):
    """Listing records made up for the tests, from
    (id, selftext, author_name or None, edited, created_utc, batch, pos, score)."""
    data = []
    for (pid, body, author, edited, created, batch, pos, score) in rows:
        data.append((pid, "title " + str(pid), None if author is None else (author,), body, "u", score, 3,
                     0.505, True, edited, created, "comm", T0 + dt.timedelta(days=batch), batch, pos))
    return spark.createDataFrame(data, schemas.LISTING)


def test_flatten_bodies_authors_and_edits(spark):
    rows = [("a", "", None, "false", 1704067200.9, 1, 0, 1),
            ("b", " ", "x", "0", 1704067200.0, 1, 1, 1),
            ("c", "body", "y", "true", None, 1, 2, 1),
            ("d", None, "z", "1704067200.9", 1.5, 1, 3, 1),
            ("e", "x", "z", "not a number", 0.0, 1, 4, 1)]
    flat = {r["id"]: r for r in ingest.flatten_listings(listing(spark, rows), keep=()).collect()}
    assert flat["a"]["author"] is None and flat["a"]["text_content"] is None
    assert flat["b"]["text_content"] == " "
    assert flat["c"]["text_content"] == "body"
    assert flat["a"]["edited"] is None and flat["b"]["edited"] is None and flat["e"]["edited"] is None
    assert flat["c"]["edited"] == dt.datetime(1970, 1, 1, 0, 0, 1)
    assert flat["d"]["edited"] == dt.datetime(2024, 1, 1, 0, 0, 0)
    assert flat["a"]["created_at"] == dt.datetime(2024, 1, 1, 0, 0, 0)
    assert flat["c"]["created_at"] is None
    assert flat["a"]["fetched_at"] == T0.replace(microsecond=0) + dt.timedelta(days=1)
    assert flat["a"]["post_type"] == "new"


def test_labels_and_two_decimal_storage(spark):
    df = spark.createDataFrame([(0.5,), (0.5001,), (-0.5,), (-0.5001,), (None,), (0.505,)], "s float")
    out = df.select(fc.sentiment_label("s").alias("f"), fc.to_money("s").alias("m")).collect()
    assert [r["f"] for r in out] == ["Neutral", "Positive", "Neutral", "Negative", "Neutral", "Positive"]
    assert out[5]["m"] == Decimal("0.50")


def test_flag_to_text(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "b boolean")
    assert [r[0] for r in df.select(fc.flag_to_text("b")).collect()] == ["1", "0", None]


def test_first_wins_keeps_earliest_fetch(spark):
    rows = [("k", "later", "x", "false", 1.0, 2, 0, 9), ("k", "first", "x", "false", 1.0, 1, 5, 1),
            ("k", "first", "x", "false", 1.0, 1, 5, 1), ("j", "only", "x", "false", 1.0, 3, 0, 4)]
    flat = ingest.valid_rows(ingest.flatten_listings(listing(spark, rows)))
    out = {r["id"]: r for r in ingest.first_wins_dedup(flat).collect()}
    assert len(out) == 2
    assert out["k"]["score"] == 1 and out["k"]["text_content"] == "first" and out["k"]["batch_id"] == 1


def test_quarantine_reasons_in_order(spark):
    long_id = "x" * 51
    rows = [(None, "b", "x", "false", 1.0, 1, 0, 1), (long_id, "b", "y" * 101, "false", 1.0, 1, 1, 1),
            ("ok", "b", "y" * 101, "false", 1.0, 1, 2, 1), ("fine", "b", "y" * 100, "false", None, 1, 3, None)]
    q = {r["listing_pos"]: r["reason"] for r in ingest.quarantine(ingest.flatten_listings(listing(spark, rows))).collect()}
    assert q == {0: "null_id", 1: "long_id", 2: "long_value"}


def test_insert_if_absent_is_exact_and_case_sensitive(spark):
    batch = spark.createDataFrame([("a",), ("A",), ("b",)], "id string")
    target = spark.createDataFrame([("a",), (None,)], "id string")
    assert sorted(r["id"] for r in ingest.insert_if_absent(batch, target).collect()) == ["A", "b"]


def test_primary_key_check(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "id string")
    assert sorted((r["id"] or "", r["n_rows"]) for r in ingest.primary_key_check(df).collect()) == [("", 2), ("a", 2)]


def test_community_filter_unknown_is_untracked(spark):
    rows = [("a", "b", "x", "false", 1.0, 1, 0, 1)]
    lst = listing(spark, rows).withColumn("community", F.lit("known")).unionByName(
        listing(spark, rows).withColumn("community", F.lit("unknown")))
    comms = spark.createDataFrame([("known", True), ("other", False)], "community string, tracked boolean")
    assert [r["community"] for r in ingest.community_filter(lst, comms).collect()] == ["known"]


def test_newest_per_community_ties_and_nulls(spark):
    ts = dt.datetime(2025, 1, 1)
    df = spark.createDataFrame([("c", "b", ts), ("c", "a", ts), ("c", "z", None), ("c", "y", ts - dt.timedelta(1))],
                               "community string, id string, created_at timestamp")
    out = [(r["id"], r["rank"]) for r in ingest.newest_per_community(df, 3).orderBy("rank").collect()]
    assert out == [("a", 1), ("b", 2), ("y", 3)]


def test_first_wins_with_a_hot_key_in_a_third_of_rows(spark):
    rows = [("hot", f"v{b}", "x", "false", 1.0, b, p, b * 10 + p) for b in range(1, 31) for p in range(10)]
    rows += [(f"k{i}", "b", "x", "false", 1.0, 40 + i % 5, i, i) for i in range(600)]
    flat = ingest.valid_rows(ingest.flatten_listings(listing(spark, rows).repartition(9)))
    out = {r["id"]: r for r in ingest.first_wins_dedup(flat).collect()}
    assert len(out) == 601
    assert out["hot"]["batch_id"] == 1 and out["hot"]["listing_pos"] == 0 and out["hot"]["score"] == 10
