"""Dashboard reports over the analytics table.

All are grouped aggregations with map-side partial combine; rankings use
windows whose per-group limit the optimizer pushes below the shuffle. The
stored (two-decimal) score and stored label are used as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmood.functions import columns as fc
from postmood.operators.ingest import raise_window_limit
from postmood.sources.tables import Tables

# Independent SQL (DuckDB) stating what some reports return; tests compare.
_LABEL_COUNTS_SQL = """
       COUNT(*) FILTER (WHERE sentiment_score_flag = 'Positive') AS n_positive,
       COUNT(*) FILTER (WHERE sentiment_score_flag = 'Neutral') AS n_neutral,
       COUNT(*) FILTER (WHERE sentiment_score_flag = 'Negative') AS n_negative"""

SENTIMENT_DISTRIBUTION_SQL = """
SELECT sentiment_score_flag, COUNT(*) AS n_posts,
       ROUND(100.0 * COUNT(*) / SUM(COUNT(*)) OVER (), 2) AS pct
FROM analytics_posts GROUP BY sentiment_score_flag"""

COMMUNITY_SENTIMENT_DISTRIBUTION_SQL = """
SELECT community, sentiment_score_flag, COUNT(*) AS n_posts,
       ROUND(100.0 * COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY community), 2) AS pct
FROM analytics_posts GROUP BY community, sentiment_score_flag"""

SENTIMENT_OVER_TIME_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS period, community, COUNT(*) AS n_posts,
       ROUND(AVG(CAST(sentiment_score AS DOUBLE)), 4) AS avg_sentiment,""" + _LABEL_COUNTS_SQL + """
FROM analytics_posts GROUP BY 1, 2"""

TOP_POSTS_SQL = """
SELECT sentiment_score_flag, rank, post_id, community, title, score, sentiment_score FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY sentiment_score_flag
                                    ORDER BY score DESC NULLS LAST, post_id) AS INTEGER) AS rank
  FROM analytics_posts) WHERE rank <= 10"""

SENTIMENT_HISTOGRAM_SQL = """
SELECT community, CAST(LEAST(FLOOR(sentiment_score * 10), 9) / 10 AS DECIMAL(3,1)) AS bin_low,
       COUNT(*) AS n_posts
FROM analytics_posts WHERE sentiment_score IS NOT NULL GROUP BY 1, 2"""

SENTIMENT_BY_HOUR_OF_WEEK_SQL = """
WITH a AS (SELECT created_at AT TIME ZONE 'UTC' AS t, sentiment_score, sentiment_score_flag
           FROM analytics_posts WHERE created_at IS NOT NULL)
SELECT CAST(isodow(t) AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour, COUNT(*) AS n_posts,
       ROUND(AVG(CAST(sentiment_score AS DOUBLE)), 4) AS avg_sentiment,
       ROUND(100.0 * COUNT(*) FILTER (WHERE sentiment_score_flag = 'Negative') / COUNT(*), 2) AS pct_negative
FROM a GROUP BY 1, 2"""

COMMUNITY_SUMMARY_SQL = """
SELECT community, COUNT(*) AS n_posts, ROUND(AVG(CAST(sentiment_score AS DOUBLE)), 4) AS avg_sentiment,
       ROUND(100.0 * COUNT(*) FILTER (WHERE sentiment_score_flag = 'Positive') / COUNT(*), 2) AS pct_positive,
       ROUND(100.0 * COUNT(*) FILTER (WHERE sentiment_score_flag = 'Neutral') / COUNT(*), 2) AS pct_neutral,
       ROUND(100.0 * COUNT(*) FILTER (WHERE sentiment_score_flag = 'Negative') / COUNT(*), 2) AS pct_negative,
       ROUND(AVG(CAST(score AS DOUBLE)), 2) AS avg_votes,
       MIN(created_at) AS first_post_at, MAX(created_at) AS last_post_at
FROM analytics_posts GROUP BY community"""

FLAG_CONSISTENCY_CHECK_SQL = """
SELECT post_id, sentiment_score, sentiment_score_flag FROM analytics_posts
WHERE (sentiment_score_flag = 'Positive' AND sentiment_score < 0.50)
   OR (sentiment_score_flag = 'Negative' AND sentiment_score > -0.50)
   OR (sentiment_score_flag = 'Neutral' AND abs(sentiment_score) > 0.50)
   OR sentiment_score_flag IS NULL OR sentiment_score_flag NOT IN ('Positive', 'Neutral', 'Negative')"""

POST_ENGAGEMENT_BY_SENTIMENT_SQL = """
SELECT a.community, a.sentiment_score_flag, COUNT(*) AS n_posts,
       ROUND(AVG(CAST(a.score AS DOUBLE)), 2) AS avg_votes,
       ROUND(AVG(CAST(r.num_comments AS DOUBLE)), 2) AS avg_comments
FROM analytics_posts a JOIN raw_posts r ON r.id = a.post_id GROUP BY 1, 2"""

AUTHOR_SENTIMENT_PROFILE_SQL = """
SELECT r.author, COUNT(*) AS n_posts, COUNT(DISTINCT a.community) AS n_communities,
       ROUND(AVG(CAST(a.sentiment_score AS DOUBLE)), 4) AS avg_sentiment,
       ROUND(100.0 * COUNT(*) FILTER (WHERE a.sentiment_score_flag = 'Negative') / COUNT(*), 2) AS pct_negative
FROM analytics_posts a JOIN raw_posts r ON r.id = a.post_id
WHERE r.author IS NOT NULL GROUP BY r.author HAVING COUNT(*) >= 5"""

_WEEKLY_SQL = """
WITH w AS (SELECT community,
                  CAST(date_trunc('week', created_at AT TIME ZONE 'UTC') AS DATE) AS week,
                  COUNT(*) AS n_posts, AVG(CAST(sentiment_score AS DOUBLE)) AS a
           FROM analytics_posts WHERE created_at IS NOT NULL GROUP BY 1, 2)"""

WEEKLY_SENTIMENT_CHANGE_SQL = _WEEKLY_SQL + """
SELECT w.community, w.week, w.n_posts, ROUND(w.a, 4) AS avg_sentiment, ROUND(p.a, 4) AS prev_avg,
       ROUND(w.a - p.a, 4) AS change
FROM w LEFT JOIN w p ON p.community IS NOT DISTINCT FROM w.community AND p.week = w.week - INTERVAL 7 DAY"""

COMMUNITY_SENTIMENT_RANK_SQL = _WEEKLY_SQL + """
SELECT week, community, n_posts, ROUND(a, 4) AS avg_sentiment,
       CAST(ROW_NUMBER() OVER (PARTITION BY week ORDER BY a DESC, community) AS INTEGER) AS rank
FROM w WHERE n_posts >= 20"""

ROLLING_SENTIMENT_7D_SQL = """
WITH d AS (SELECT community, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS n,
                  SUM(sentiment_score) AS s, COUNT(sentiment_score) AS ns
           FROM analytics_posts WHERE created_at IS NOT NULL GROUP BY 1, 2)
SELECT a.community, a.day, SUM(b.n) AS n_posts_7d, ROUND(CAST(SUM(b.s) AS DOUBLE) / SUM(b.ns), 4) AS avg_7d
FROM d a JOIN d b ON b.community IS NOT DISTINCT FROM a.community
                  AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
GROUP BY a.community, a.day"""

EXTREME_POSTS_DAILY_SQL = """
WITH a AS (SELECT *, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day FROM analytics_posts
           WHERE created_at IS NOT NULL),
     r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY community, day
                                        ORDER BY sentiment_score DESC, score DESC NULLS LAST, post_id) AS hi,
                     ROW_NUMBER() OVER (PARTITION BY community, day
                                        ORDER BY sentiment_score, score DESC NULLS LAST, post_id) AS lo,
                     COUNT(*) OVER (PARTITION BY community, day) AS n
           FROM a)
SELECT community, day, MAX(n) AS n_posts,
       MAX(post_id) FILTER (WHERE hi = 1) AS max_post_id, MAX(sentiment_score) FILTER (WHERE hi = 1) AS max_sentiment,
       MAX(post_id) FILTER (WHERE lo = 1) AS min_post_id, MAX(sentiment_score) FILTER (WHERE lo = 1) AS min_sentiment
FROM r GROUP BY community, day"""

NEGATIVE_SPIKE_DAYS_SQL = """
WITH allc AS (SELECT community, COUNT(*) FILTER (WHERE sentiment_score_flag = 'Negative') * 1.0 / COUNT(*) AS s
              FROM analytics_posts GROUP BY community),
     d AS (SELECT community, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS n_posts,
                  COUNT(*) FILTER (WHERE sentiment_score_flag = 'Negative') * 1.0 / COUNT(*) AS s
           FROM analytics_posts WHERE created_at IS NOT NULL GROUP BY 1, 2)
SELECT d.community, d.day, d.n_posts, ROUND(100.0 * d.s, 2) AS pct_negative_day,
       ROUND(100.0 * allc.s, 2) AS pct_negative_all
FROM d JOIN allc ON allc.community IS NOT DISTINCT FROM d.community
WHERE d.n_posts >= 20 AND allc.s > 0 AND d.s >= 2 * allc.s"""

ENGAGEMENT_CORRELATION_SQL = """
WITH a AS (SELECT community, CAST(sentiment_score AS DOUBLE) AS x, CAST(score AS DOUBLE) AS y
           FROM analytics_posts WHERE score IS NOT NULL AND sentiment_score IS NOT NULL)
SELECT community, COUNT(*) AS n_posts,
       CASE WHEN stddev_pop(x) > 0 AND stddev_pop(y) > 0
            THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS corr
FROM a GROUP BY community HAVING COUNT(*) >= 30"""


SENTIMENT_BY_BODY_LENGTH_SQL = """
WITH a AS (SELECT *, CAST(pow(2, floor(log2(length(text_content)))) AS BIGINT) AS b
           FROM analytics_posts WHERE length(text_content) > 0)
SELECT b AS length_from, 2 * b - 1 AS length_to, COUNT(*) AS n_posts,
       ROUND(AVG(CAST(sentiment_score AS DOUBLE)), 4) AS avg_sentiment,
       ROUND(100.0 * COUNT(*) FILTER (WHERE sentiment_score_flag = 'Positive') / COUNT(*), 2) AS pct_positive,
       ROUND(100.0 * COUNT(*) FILTER (WHERE sentiment_score_flag = 'Negative') / COUNT(*), 2) AS pct_negative
FROM a GROUP BY b"""


def _score():
    return F.col("sentiment_score")


def _flag():
    return F.col("sentiment_score_flag")


def _label_counts():
    return [fc.count_if(_flag() == F.lit(fc.POSITIVE)).alias("n_positive"),
            fc.count_if(_flag() == F.lit(fc.NEUTRAL)).alias("n_neutral"),
            fc.count_if(_flag() == F.lit(fc.NEGATIVE)).alias("n_negative")]


def _avg4():
    return F.round(F.avg(_score().cast("double")), 4)


def sentiment_distribution(analytics: DataFrame) -> DataFrame:
    """Share of posts per stored label, in percent.

    The total is a window over the (at most a handful of) label rows, so no
    second pass over the table is needed.
    """
    counts = analytics.groupBy("sentiment_score_flag").agg(F.count(F.lit(1)).alias("n_posts"))
    total = F.sum("n_posts").over(Window.partitionBy())
    return counts.select("sentiment_score_flag", "n_posts", fc.pct(F.col("n_posts"), total).alias("pct"))


def sentiment_over_time(analytics: DataFrame, grain: str = "day") -> DataFrame:
    """Posts, mean score and label counts per period and community."""
    period = F.to_date(F.date_trunc(grain, F.col("created_at")))
    return analytics.groupBy(period.alias("period"), "community").agg(
        F.count(F.lit(1)).alias("n_posts"), _avg4().alias("avg_sentiment"), *_label_counts())


def top_posts(analytics: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` posts by votes within each label (NULL votes last, ties by id)."""
    raise_window_limit(analytics.sparkSession, k)
    w = Window.partitionBy("sentiment_score_flag").orderBy(F.col("score").desc_nulls_last(),
                                                           F.col("post_id").asc())
    ranked = analytics.select("sentiment_score_flag", "post_id", "community", "title", "score",
                              "sentiment_score", F.row_number().over(w).cast("int").alias("rank"))
    return ranked.where(F.col("rank") <= k).select(
        "sentiment_score_flag", "rank", "post_id", "community", "title", "score", "sentiment_score")


def community_sentiment_distribution(analytics: DataFrame) -> DataFrame:
    """Share of each label within each community."""
    counts = analytics.groupBy("community", "sentiment_score_flag").agg(F.count(F.lit(1)).alias("n_posts"))
    total = F.sum("n_posts").over(Window.partitionBy("community"))
    return counts.select("community", "sentiment_score_flag", "n_posts",
                         fc.pct(F.col("n_posts"), total).alias("pct"))


def _weekly(analytics: DataFrame) -> DataFrame:
    return (analytics.where(F.col("created_at").isNotNull())
            .groupBy("community", fc.iso_week_monday("created_at").alias("week"))
            .agg(F.count(F.lit(1)).alias("n_posts"), F.avg(_score().cast("double")).alias("avg_raw")))


def weekly_sentiment_change(analytics: DataFrame) -> DataFrame:
    """Mean score per community and ISO week, and the change from the week before.

    The previous week is found by an equi-join on (community, week - 7 days)
    between two copies of the small weekly aggregate, so a missing week
    gives NULL instead of comparing with an older week.
    """
    weekly = _weekly(analytics)
    prev = weekly.select(F.col("community").alias("p_community"), F.date_add("week", 7).alias("p_week"),
                         F.col("avg_raw").alias("prev_raw"))
    # NULL community is a group of its own, so it is matched NULL-safely.
    j = weekly.join(prev, F.col("community").eqNullSafe(F.col("p_community"))
                    & (F.col("week") == F.col("p_week")), "left")
    return j.select("community", "week", "n_posts",
                    F.round("avg_raw", 4).alias("avg_sentiment"),
                    F.round("prev_raw", 4).alias("prev_avg"),
                    F.round(F.col("avg_raw") - F.col("prev_raw"), 4).alias("change"))


def rolling_sentiment_7d(analytics: DataFrame) -> DataFrame:
    """Seven-calendar-day rolling count and mean per community.

    Per (community, day) sums and counts first, then a range window over the
    day number, so the window sees one row per active day, not per post.
    """
    daily = (analytics.where(F.col("created_at").isNotNull())
             .groupBy("community", fc.utc_date("created_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum(_score()).alias("s"), F.count(_score()).alias("n_s")))
    dnum = F.unix_date("day")
    w = Window.partitionBy("community").orderBy(dnum).rangeBetween(-6, 0)
    return daily.select(
        "community", "day",
        F.sum("n").over(w).alias("n_posts_7d"),
        F.round(F.sum("s").over(w).cast("double") / F.sum("n_s").over(w).cast("double"), 4).alias("avg_7d"))


def community_sentiment_rank(analytics: DataFrame, min_posts: int = 20) -> DataFrame:
    """Communities ranked by mean score each week, with at least ``min_posts``."""
    weekly = _weekly(analytics).where(F.col("n_posts") >= min_posts)
    w = Window.partitionBy("week").orderBy(F.col("avg_raw").desc(), F.col("community").asc())
    return weekly.select("week", "community", "n_posts", F.round("avg_raw", 4).alias("avg_sentiment"),
                         F.row_number().over(w).cast("int").alias("rank"))


def extreme_posts_daily(analytics: DataFrame) -> DataFrame:
    """Most positive and most negative post per community and day.

    ``max``/``min`` over structs ordered (score, votes, reversed id) pick the
    winners in one aggregation with map-side combine.
    """
    a = analytics.where(F.col("created_at").isNotNull())
    # Ordering structs for min_by: best = highest score, then most votes
    # (NULL lowest), then smallest post_id; worst = lowest score, same ties.
    best = F.min_by(F.struct(F.col("post_id").alias("id"), _score().alias("s")),
                    F.struct((-_score()).alias("a"), F.col("score").isNull().alias("b"), (-F.col("score")).alias("c"),
                             F.col("post_id").alias("d")))
    worst = F.min_by(F.struct(F.col("post_id").alias("id"), _score().alias("s")),
                     F.struct(_score().alias("a"), F.col("score").isNull().alias("b"), (-F.col("score")).alias("c"),
                              F.col("post_id").alias("d")))
    g = a.groupBy("community", fc.utc_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_posts"), best.alias("best"), worst.alias("worst"))
    return g.select("community", "day", "n_posts",
                    F.col("best.id").alias("max_post_id"), F.col("best.s").alias("max_sentiment"),
                    F.col("worst.id").alias("min_post_id"), F.col("worst.s").alias("min_sentiment"))


def sentiment_histogram(analytics: DataFrame) -> DataFrame:
    """Posts per community in score bins of 0.1 from -1.0 to 0.9 (1.00 joins 0.9)."""
    low = F.least(F.floor(_score() * 10), F.lit(9)) / F.lit(10)
    return analytics.where(_score().isNotNull()).groupBy("community", low.cast("decimal(3,1)").alias("bin_low")).agg(
        F.count(F.lit(1)).alias("n_posts"))


def sentiment_by_hour_of_week(analytics: DataFrame) -> DataFrame:
    """Posts, mean score and negative share per weekday (1 = Monday) and hour."""
    a = analytics.where(F.col("created_at").isNotNull())
    weekday = ((F.dayofweek("created_at") + 5) % 7 + 1).cast("int")
    g = a.groupBy(weekday.alias("weekday"), F.hour("created_at").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_posts"), _avg4().alias("avg_sentiment"),
        fc.count_if(_flag() == F.lit(fc.NEGATIVE)).alias("n_neg"))
    return g.select("weekday", "hour", "n_posts", "avg_sentiment",
                    fc.pct(F.col("n_neg"), F.col("n_posts")).alias("pct_negative"))


def post_engagement_by_sentiment(analytics: DataFrame, raw: DataFrame) -> DataFrame:
    """Mean votes and comments per community and label (raw rows joined by key)."""
    j = analytics.join(raw.select(F.col("id").alias("post_id"), "num_comments"), "post_id", "inner")
    return j.groupBy("community", "sentiment_score_flag").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.round(F.avg(F.col("score").cast("double")), 2).alias("avg_votes"),
        F.round(F.avg(F.col("num_comments").cast("double")), 2).alias("avg_comments"))


def author_sentiment_profile(analytics: DataFrame, raw: DataFrame, min_posts: int = 5) -> DataFrame:
    """Mean score and negative share of authors with at least ``min_posts`` posts."""
    j = analytics.join(raw.select(F.col("id").alias("post_id"), "author"), "post_id", "inner")
    g = j.where(F.col("author").isNotNull()).groupBy("author").agg(
        F.count(F.lit(1)).alias("n_posts"), F.countDistinct("community").alias("n_communities"),
        _avg4().alias("avg_sentiment"), fc.count_if(_flag() == F.lit(fc.NEGATIVE)).alias("n_neg"))
    return g.where(F.col("n_posts") >= min_posts).select(
        "author", "n_posts", "n_communities", "avg_sentiment",
        fc.pct(F.col("n_neg"), F.col("n_posts")).alias("pct_negative"))


def engagement_correlation(analytics: DataFrame, min_posts: int = 30) -> DataFrame:
    """Pearson correlation of stored score and votes per community."""
    a = analytics.where(F.col("score").isNotNull() & _score().isNotNull()).select(
        "community", _score().cast("double").alias("x"), F.col("score").cast("double").alias("y"))
    g = a.groupBy("community").agg(
        F.count(F.lit(1)).alias("n_posts"), F.covar_pop("x", "y").alias("cov"),
        F.stddev_pop("x").alias("sd_x"), F.stddev_pop("y").alias("sd_y"))
    # Zero variance on either side has no correlation (NULL), never an error.
    corr = F.when((F.col("sd_x") > 0) & (F.col("sd_y") > 0),
                  F.col("cov") / (F.col("sd_x") * F.col("sd_y")))
    return g.where(F.col("n_posts") >= min_posts).select("community", "n_posts", corr.alias("corr"))


def community_summary(analytics: DataFrame) -> DataFrame:
    """One dashboard line per community."""
    g = analytics.groupBy("community").agg(
        F.count(F.lit(1)).alias("n_posts"), _avg4().alias("avg_sentiment"), *_label_counts(),
        F.round(F.avg(F.col("score").cast("double")), 2).alias("avg_votes"),
        F.min("created_at").alias("first_post_at"), F.max("created_at").alias("last_post_at"))
    n = F.col("n_posts")
    return g.select("community", "n_posts", "avg_sentiment",
                    fc.pct(F.col("n_positive"), n).alias("pct_positive"),
                    fc.pct(F.col("n_neutral"), n).alias("pct_neutral"),
                    fc.pct(F.col("n_negative"), n).alias("pct_negative"),
                    "avg_votes", "first_post_at", "last_post_at")


def negative_spike_days(analytics: DataFrame, min_posts: int = 20) -> DataFrame:
    """Days on which a community's negative share was at least twice its overall share."""
    a = analytics.withColumn("neg", (_flag() == F.lit(fc.NEGATIVE)).cast("long"))
    overall = a.groupBy("community").agg(F.sum("neg").alias("neg_all"), F.count(F.lit(1)).alias("n_all"))
    daily = (a.where(F.col("created_at").isNotNull())
             .groupBy("community", fc.utc_date("created_at").alias("day"))
             .agg(F.sum("neg").alias("neg_day"), F.count(F.lit(1)).alias("n_posts")))
    o = overall.withColumnRenamed("community", "o_community")
    j = daily.join(o, F.col("community").eqNullSafe(F.col("o_community")))
    day_share = F.col("neg_day").cast("double") / F.col("n_posts")
    all_share = F.col("neg_all").cast("double") / F.col("n_all")
    keep = (F.col("n_posts") >= min_posts) & (all_share > 0) & (day_share >= F.lit(2.0) * all_share)
    return j.where(keep).select(
        "community", "day", "n_posts",
        F.round(F.lit(100.0) * day_share, 2).alias("pct_negative_day"),
        F.round(F.lit(100.0) * all_share, 2).alias("pct_negative_all"))


def flag_consistency_check(analytics: DataFrame) -> DataFrame:
    """Stored posts whose label contradicts their stored score."""
    half = F.lit(0.5).cast("decimal(5,2)")
    bad = (((_flag() == fc.POSITIVE) & (_score() < half)) | ((_flag() == fc.NEGATIVE) & (_score() > -half))
           | ((_flag() == fc.NEUTRAL) & (F.abs(_score()) > half)) | ~_flag().isin(*fc.LABELS) | _flag().isNull())
    return analytics.where(F.coalesce(bad, F.lit(False))).select("post_id", "sentiment_score",
                                                                  "sentiment_score_flag")


def approx_sentiment_quantiles(analytics: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles and quartiles per community (Greenwald-Khanna sketch).

    ``accuracy`` 10000 bounds the rank error by n / 10000, well inside 1%.
    """
    qs = [0.1, 0.25, 0.5, 0.75, 0.9]
    g = analytics.where(_score().isNotNull()).groupBy("community").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.percentile_approx(_score().cast("double"), qs, accuracy).alias("q"))
    return g.select("community", "n_posts", *[F.col("q")[i].alias(n)
                                              for i, n in enumerate(["p10", "p25", "p50", "p75", "p90"])])


def approx_sentiment_share(analytics: DataFrame, seed: int = 17, m: int = 10000) -> DataFrame:
    """Label shares estimated from a Bernoulli sample of about ``m`` rows.

    The sampling fraction min(1, m / n) needs the row count, a single number
    computed by one aggregation.
    """
    n = analytics.count()
    fraction = 1.0 if n == 0 else min(1.0, m / n)
    sample = analytics if fraction >= 1.0 else analytics.sample(False, fraction, seed)
    counts = sample.groupBy("sentiment_score_flag").agg(F.count(F.lit(1)).alias("k"))
    total = F.sum("k").over(Window.partitionBy())
    return counts.select("sentiment_score_flag", fc.pct(F.col("k"), total).alias("pct_est"))


# ---------------------------------------------------------------------------
# Entry points over a folder of tables
# ---------------------------------------------------------------------------

def _a(spark, d):
    return Tables(spark, d).analytics_posts


def sentiment_distribution_at(spark, d):
    return sentiment_distribution(_a(spark, d))


def sentiment_over_time_at(spark, d):
    return sentiment_over_time(_a(spark, d))


def top_posts_at(spark, d):
    return top_posts(_a(spark, d))


def community_sentiment_distribution_at(spark, d):
    return community_sentiment_distribution(_a(spark, d))


def weekly_sentiment_change_at(spark, d):
    return weekly_sentiment_change(_a(spark, d))


def rolling_sentiment_7d_at(spark, d):
    return rolling_sentiment_7d(_a(spark, d))


def community_sentiment_rank_at(spark, d):
    return community_sentiment_rank(_a(spark, d))


def extreme_posts_daily_at(spark, d):
    return extreme_posts_daily(_a(spark, d))


def sentiment_histogram_at(spark, d):
    return sentiment_histogram(_a(spark, d))


def sentiment_by_hour_of_week_at(spark, d):
    return sentiment_by_hour_of_week(_a(spark, d))


def post_engagement_by_sentiment_at(spark, d):
    t = Tables(spark, d)
    return post_engagement_by_sentiment(t.analytics_posts, t.raw_posts)


def author_sentiment_profile_at(spark, d):
    t = Tables(spark, d)
    return author_sentiment_profile(t.analytics_posts, t.raw_posts)


def engagement_correlation_at(spark, d):
    return engagement_correlation(_a(spark, d))


def community_summary_at(spark, d):
    return community_summary(_a(spark, d))


def negative_spike_days_at(spark, d):
    return negative_spike_days(_a(spark, d))


def flag_consistency_check_at(spark, d):
    return flag_consistency_check(_a(spark, d))


def approx_sentiment_quantiles_at(spark, d):
    return approx_sentiment_quantiles(_a(spark, d))


def approx_sentiment_share_at(spark, d):
    return approx_sentiment_share(_a(spark, d))


def sentiment_by_body_length(analytics: DataFrame) -> DataFrame:
    """Mean stored score and label shares per body-length bucket.

    Buckets double in width: a body of n code points falls in the bucket
    starting at the largest power of two not above n (16, 32, 64, ...).
    """
    n = F.length("text_content")
    bucket = F.when(n > 0, F.pow(F.lit(2), F.floor(F.log2(n.cast("double")))).cast("long"))
    g = analytics.where(n > 0).groupBy(bucket.alias("length_from")).agg(
        F.count(F.lit(1)).alias("n_posts"), _avg4().alias("avg_sentiment"), *_label_counts())
    return g.select("length_from", (F.col("length_from") * 2 - 1).alias("length_to"), "n_posts", "avg_sentiment",
                    fc.pct(F.col("n_positive"), F.col("n_posts")).alias("pct_positive"),
                    fc.pct(F.col("n_negative"), F.col("n_posts")).alias("pct_negative"))


def sentiment_by_body_length_at(spark, d):
    return sentiment_by_body_length(_a(spark, d))
