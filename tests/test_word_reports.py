"""Word and sentence reports against a direct row-at-a-time version."""

import math
import statistics
from collections import Counter, defaultdict

import pytest

from postmood.operators import ingest
from postmood.operators.scoring import Scorer
from postmood.plans import word_reports
from postmood.plans.listings import flat_valid
from postmood.sources.tables import Tables

PUNCT = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def words_of(text):
    out = set()
    for token in text.split():
        bare = token.strip(PUNCT)
        out.add((bare if len(bare) > 2 else token).lower())
    return out


def has_letter(word):
    return any(c.isalpha() for c in word)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def t(request, spark, data_root):
    return Tables(spark, f"{data_root}/{request.param}")


@pytest.fixture(scope="module")
def known(t):
    return {r[0] for r in t.lexicon.select("token").union(t.rule_words.select("token")).collect()}


def test_complaint_words(t, known):
    posts, counts = Counter(), defaultdict(Counter)
    for r in t.analytics_posts.collect():
        negative = r["sentiment_score_flag"] == "Negative"
        posts[r["community"], negative] += 1
        for word in words_of(r["text_content"]):
            if has_letter(word) and word not in known:
                counts[r["community"], word][negative] += 1
    ranked = defaultdict(list)
    for (community, word), n in counts.items():
        if n[True] >= 2:
            ranked[community].append((-(2 * n[True] + 1) / (2 * n[False] + 1), -n[True], word.encode(), n[False]))
    want = {}
    for community, found in ranked.items():
        for rank, (_, minus, word, other) in enumerate(sorted(found)[:10], 1):
            lift = (-minus / posts[community, True]) / (other / posts[community, False]) if other else None
            want[community, word.decode()] = (rank, -minus, other, lift)
    got = {(r[0], r[1]): tuple(r[2:]) for r in word_reports.complaint_words(t.analytics_posts, t.lexicon, t.rule_words).collect()}
    assert got.keys() == want.keys() and got
    for key, row in got.items():
        assert row[:3] == want[key][:3]
        assert row[3] == want[key][3] or math.isclose(row[3], want[key][3])


def sentences_of(text):
    out, start = [], 0
    for i, c in enumerate(text):
        closes = c in ".!?" and (i + 1 == len(text) or text[i + 1].isspace())
        if closes or c in "\n\r":
            out.append(text[start:i + 1])
            start = i + 1
    return [s for s in [*out, text[start:]] if s.strip()]


def test_sentence_sentiment(t):
    scorer = Scorer(t.lexicon, t.rule_words)
    posts = {r["id"]: sentences_of(r["text_content"]) for r in t.raw_posts.where("length(text_content) > 20").collect()}
    spark = t.spark
    texts = sorted({s for found in posts.values() for s in found})
    score = {r["text"]: r["s"] for r in scorer.score_column(spark.createDataFrame([(s,) for s in texts], "text string"), "text", "s").collect()}
    got = {r["id"]: r for r in word_reports.sentence_sentiment(t.raw_posts, scorer).collect()}
    assert got.keys() == posts.keys()
    for key, found in posts.items():
        scores, r = [score[s] for s in found], got[key]
        assert (r["n_sentences"], r["min_score"], r["max_score"]) == (len(found), min(scores, default=None), max(scores, default=None))
        assert (r["n_positive"], r["n_negative"]) == (sum(s > 0.5 for s in scores), sum(s < -0.5 for s in scores))
        assert r["avg_score"] == (pytest.approx(statistics.fmean(scores), abs=1e-9) if scores else None)


def test_sentence_breaks(t):
    # Texts made up for the test.
    rows = [("a", "Version 3.5 works. What?! Fine\nthen"), ("b", " \n \t \r \n                    "), ("c", "no closing mark at all here")]
    raw = t.spark.createDataFrame(rows, "id string, text_content string")
    got = {r["id"]: (r["n_sentences"], r["avg_score"] is None) for r in word_reports.sentence_sentiment(raw, Scorer(t.lexicon, t.rule_words)).collect()}
    assert got == {"a": (4, False), "b": (0, True), "c": (1, False)}


def test_suggest_communities(t, tmp_path):
    posts = ingest.first_wins_dedup(flat_valid(t.listings))
    n_posts, counts = Counter(), defaultdict(Counter)
    for r in posts.collect():
        n_posts[r["community"]] += 1
        counts[r["community"]].update(w for w in words_of(f"{r['title'] or ''}\n{r['text_content'] or ''}") if has_letter(w))
    users = Counter(word for found in counts.values() for word in found)
    weights = {c: {w: n / n_posts[c] * math.log(len(n_posts) / users[w]) for w, n in found.items()} for c, found in counts.items()}
    norms = {c: math.sqrt(sum(x * x for x in found.values())) for c, found in weights.items()}
    tracked = {r["community"] for r in t.communities.where("tracked").collect()}
    want = {}
    for c in weights.keys() - tracked:
        similar = [(-round(dot / norms[c] / norms[o], 12), o) for o in weights.keys() & tracked
                   if (dot := sum(x * weights[o].get(w, 0) for w, x in weights[c].items())) > 0]
        if similar:
            want[c] = (n_posts[c], min(similar)[1], pytest.approx(-min(similar)[0], abs=1e-9))
    got = {r[0]: tuple(r[1:]) for r in word_reports.suggest_communities(posts, t.communities, str(tmp_path / "w")).collect()}
    assert got == want and got
