"""Reports checked against brute-force pandas/Python versions and their
stated properties, at sf0.01."""

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from postmood.operators.scoring import Scorer
from postmood.plans import annotations, classifier, dashboard, listings, tables_audit
from postmood.sources.tables import Tables


@pytest.fixture(scope="module")
def t(spark, sf001):
    return Tables(spark, sf001)


def _close(a, b, tol=1e-4):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and abs(a - b) <= tol


def test_community_rank_is_unique_per_week(t):
    out = dashboard.community_sentiment_rank(t.analytics_posts, min_posts=3).toPandas()
    for _, g in out.groupby("week"):
        assert sorted(g["rank"]) == list(range(1, len(g) + 1))
        assert list(g.sort_values("rank")["avg_sentiment"]) == sorted(g["avg_sentiment"], reverse=True)


def test_author_overlap_against_brute_force(t, sf001):
    raw = pd.read_parquet(f"{sf001}/raw_posts.parquet").dropna(subset=["author"])
    sets = raw.groupby("community")["author"].apply(set).to_dict()
    want = {}
    names = sorted(sets)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            n = len(sets[a] & sets[b])
            if n >= 2:
                q = Decimal(n) / Decimal(len(sets[a] | sets[b]))
                want[(a, b)] = (n, float(q.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)))
    got = {(r["community_a"], r["community_b"]): (r["n_shared"], r["jaccard"])
           for r in tables_audit.author_community_overlap(t.raw_posts, 2).collect()}
    assert got == want


def test_approximate_counts_meet_their_bounds(t, sf001):
    lst = pd.read_parquet(f"{sf001}/listings.parquet")
    lst["day"] = pd.to_datetime(lst["fetched_at"], utc=True).dt.date
    lst["name"] = lst["author"].map(lambda a: None if a is None else a["name"])
    exact = lst.dropna(subset=["name"]).groupby(["community", "day"])["name"].nunique().to_dict()
    for r in listings.approx_distinct_authors(t.listings).collect():
        e = exact.get((r["community"], r["day"]), 0)
        assert abs(r["n_authors_est"] - e) <= max(5, 0.05 * e)
    valid = lst[lst["id"].notna() & (lst["id"].str.len() <= 50)]
    exact_posts = valid.groupby("day")["id"].nunique().to_dict()
    for r in listings.approx_distinct_posts_per_day(t.listings).collect():
        assert abs(r["n_posts_est"] - exact_posts[r["day"]]) <= 0.02 * exact_posts[r["day"]]


def test_sample_share_is_exact_when_whole_table_taken(t):
    exact = {r["sentiment_score_flag"]: r["pct"] for r in dashboard.sentiment_distribution(t.analytics_posts).collect()}
    est = {r["sentiment_score_flag"]: r["pct_est"] for r in dashboard.approx_sentiment_share(t.analytics_posts).collect()}
    assert est == exact
    small = {r["sentiment_score_flag"]: r["pct_est"]
             for r in dashboard.approx_sentiment_share(t.analytics_posts, seed=3, m=300).collect()}
    again = {r["sentiment_score_flag"]: r["pct_est"]
             for r in dashboard.approx_sentiment_share(t.analytics_posts, seed=3, m=300).collect()}
    assert small == again


def test_confusion_and_calibration_are_consistent(t):
    scorer = Scorer(t.lexicon, t.rule_words)
    cm = annotations.scorer_confusion_matrix(t.annotations, t.raw_posts, t.listings, scorer).collect()
    assert len(cm) == 9
    total = sum(r["n_posts"] for r in cm)
    cal = annotations.calibrate_label_thresholds(t.annotations, t.raw_posts, t.listings, scorer).collect()
    assert len(cal) == 19 and all(r["n_posts"] == total for r in cal)
    assert sum(r["best"] for r in cal) == 1
    at_half = [r for r in cal if float(r["threshold"]) == 0.5][0]
    assert at_half["n_correct"] == sum(r["n_posts"] for r in cm if r["label"] == r["predicted"])


def test_classifier_beats_majority_on_hold_out(spark, data_root, tmp_path, monkeypatch):
    """Both on the hold-out itself and among the predictions for all posts."""
    folder, root = f"{data_root}/sf0.1", str(tmp_path / "model")
    held = classifier.train_sentiment_classifier_at(spark, folder, root).toPandas()
    assert held["post_id"].is_unique and len(held) >= 100
    assert (held["label"] == held["predicted"]).mean() >= held["label"].value_counts(normalize=True).max() + 0.10
    monkeypatch.setattr(classifier, "train_classifier", None)  # the saved model is used
    found = classifier.predict_sentiment_labels_at(spark, folder, root).toPandas()
    assert found["confidence"].between(1 / 3 - 1e-9, 1).all()
    assert set(found["predicted"]) <= {"positive", "neutral", "negative"}
    both = held[["post_id", "label"]].merge(found, on="post_id")
    assert len(both) > 0 and (both["label"] == both["predicted"]).mean() >= both["label"].value_counts(normalize=True).max() + 0.10


def test_classifier_with_few_labels(spark, data_root, tmp_path):
    for name in ("sf0.001", "odd"):
        held = classifier.train_sentiment_classifier_at(spark, f"{data_root}/{name}", str(tmp_path / name)).toPandas()
        assert held["post_id"].is_unique


def test_load_run_summary_accounts_for_every_row(t):
    r = tables_audit.load_run_summary(t.listings, t.communities, t.raw_posts, t.analytics_posts).first()
    assert r["n_read"] == t.listings.count()
    assert r["n_read"] == (r["n_untracked"] + r["n_rejected"] + r["n_batch_repeats"] + r["n_known"]
                           + r["n_raw_inserted"])


def _label(score):
    if score is None:
        return "Neutral"
    return "Positive" if score > 0.5 else ("Negative" if score < -0.5 else "Neutral")


def test_rising_posts_against_pandas(t, sf001):
    lst = pd.read_parquet(f"{sf001}/listings.parquet")
    lst = lst[lst["id"].notna() & (lst["id"].str.len() <= 50) & lst["score"].notna()
              & (lst["community"].str.len() <= 100)
              & lst["author"].map(lambda a: a is None or a["name"] is None or len(a["name"]) <= 100)]
    lst = lst.assign(f=pd.to_datetime(lst["fetched_at"], utc=True).dt.floor("s"))
    lst = lst.sort_values(["id", "f", "batch_id", "listing_pos"]).drop_duplicates(["id", "batch_id"])
    best = {}
    for pid, g in lst.groupby("id"):
        rates = []
        prev = None
        for f, s in zip(g["f"], g["score"]):
            if prev is not None:
                h = (f - prev[0]).total_seconds() / 3600
                if h > 0:
                    rates.append((s - prev[1]) / h)
            prev = (f, s)
        if rates:
            best[pid] = (g["community"].min(), max(rates))
    per_c = defaultdict(list)
    for pid, (c, r) in best.items():
        per_c[c].append((-r, pid))
    want = {(c, pid): round(-negr, 2) for c, v in per_c.items() for negr, pid in sorted(v)[:10]}
    got = {(r["community"], r["id"]): r["max_votes_per_hour"] for r in listings.rising_posts(t.listings).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert _close(got[k], v, 0.011)


def _brute(t):
    lexicon = {r["token"]: r["valence"] for r in t.lexicon.collect()}
    rules = {r["token"]: (r["kind"], r["weight"]) for r in t.rule_words.collect()}
    return lexicon, rules


def test_latest_post_snapshot_small_rows(spark):
    """Listing rows and a prior snapshot made up for the test."""
    import datetime as dt
    from postmood import schemas
    t0 = dt.datetime(2025, 3, 1)

    def lrow(pid, batch, days, score, ratio):
        return (pid, "t", ("a",), "body", "u", score, 1, ratio, False, "false", 1.7e9, "c",
                t0 + dt.timedelta(days=days), batch, 0)

    listings_df = spark.createDataFrame(
        [lrow("old", 1, 1, 5, 0.505), lrow("old", 2, 3, 9, 0.5), lrow("new", 3, 2, 7, 0.25),
         lrow("stale", 4, 0, 1, 0.1)], schemas.LISTING)
    prior = spark.createDataFrame(
        [("old", "c0", t0, 1, 1, None, None, t0 + dt.timedelta(days=2)),
         ("stale", "c0", t0, 3, 3, None, None, t0 + dt.timedelta(days=1))],
        "id string, community string, created_at timestamp, score bigint, num_comments int, "
        "upvote_ratio decimal(5,2), edited timestamp, fetched_at timestamp")
    out = {r["id"]: r for r in listings.latest_post_snapshot(prior, listings_df).collect()}
    assert out["old"]["score"] == 9 and out["old"]["community"] == "c0"
    assert out["new"]["score"] == 7 and out["new"]["community"] == "c"
    assert str(out["new"]["upvote_ratio"]) == "0.25"
    assert out["stale"]["score"] == 3


def test_sample_share_within_two_points_when_sampling(spark, data_root):
    a = Tables(spark, f"{data_root}/sf0.1").analytics_posts
    exact = {r["sentiment_score_flag"]: r["pct"] for r in dashboard.sentiment_distribution(a).collect()}
    est = {r["sentiment_score_flag"]: r["pct_est"] for r in dashboard.approx_sentiment_share(a, seed=5, m=3000).collect()}
    assert set(est) <= set(exact)
    assert all(abs(est[k] - exact[k]) <= 2.0 for k in est)
