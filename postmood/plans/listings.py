"""Views, checks and reports over landed listings.

Every function takes DataFrames and returns a DataFrame; the ``*_at``
functions read the tables from a folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmood.functions import columns as fc
from postmood.functions import text as tx
from postmood.operators import ingest, loads
from postmood.session import fresh_dir, logical_run_ts, to_run_ts
from postmood.sources.tables import Tables

EPOCH_SECOND_ONE = "1970-01-01 00:00:01"

# Independent SQL (DuckDB) stating what some checks return; tests compare.
PRIMARY_KEY_CHECK_SQL = """
SELECT id, COUNT(*) AS n_rows FROM listings GROUP BY id HAVING id IS NULL OR COUNT(*) > 1"""

ORPHAN_COMMUNITIES_SQL = """
WITH f AS (SELECT community, COUNT(*) AS n FROM listings GROUP BY community)
SELECT f.community, 'unlisted' AS status, f.n AS n_rows
FROM f LEFT JOIN communities c ON c.community = f.community WHERE c.community IS NULL
UNION ALL
SELECT c.community, 'silent' AS status, 0 AS n_rows
FROM communities c LEFT JOIN f ON f.community = c.community WHERE c.tracked AND f.community IS NULL"""

LISTING_PROFILE_SQL = """
SELECT batch_id, MIN(community) AS community, MIN(fetched_at) AS fetched_at, COUNT(*) AS n_rows,
       COUNT(DISTINCT id) AS n_distinct_ids,
       COUNT(*) FILTER (WHERE id IS NULL) AS n_null_id,
       COUNT(*) FILTER (WHERE length(id) > 50) AS n_long_id,
       COUNT(*) FILTER (WHERE created_utc IS NULL) AS n_null_created,
       COUNT(*) FILTER (WHERE upvote_ratio IS NULL OR upvote_ratio < 0 OR upvote_ratio > 1) AS n_bad_ratio,
       COUNT(*) FILTER (WHERE author IS NULL OR author.name IS NULL) AS n_no_author
FROM listings GROUP BY batch_id"""

DUPLICATE_LISTING_ROWS_SQL = """
WITH d AS (SELECT batch_id, COUNT(*) AS copies FROM listings
           GROUP BY id, title, author, selftext, url, score, num_comments, upvote_ratio, over_18,
                    edited, created_utc, community, fetched_at, batch_id, listing_pos)
SELECT batch_id, CAST(SUM(copies) AS BIGINT) AS n_rows, COUNT(*) AS n_distinct,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS n_repeated, MIN(copies) >= 2 AS fully_replayed
FROM d GROUP BY batch_id HAVING SUM(copies) > COUNT(*)"""

# Flattened listing rows, valid rows and first versions, shared by the SQL
# below. White space is the same set the tokenizer splits on.
_WS_RE2 = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

FLAT_LISTINGS_SQL = """
WITH e AS (SELECT *, CASE WHEN lower(trim(edited)) = 'true' THEN 1.0
                          ELSE TRY_CAST(trim(edited) AS DOUBLE) END AS e_num FROM listings),
     flat AS (
  SELECT id, community, 'new' AS post_type, title, author.name AS author,
         CASE WHEN selftext <> '' THEN selftext END AS text_content, url, score, num_comments,
         upvote_ratio, over_18,
         CASE WHEN e_num <> 0 AND NOT isnan(e_num) AND abs(e_num) <= 253402300799
              THEN to_timestamp(trunc(e_num)) END AS edited,
         CASE WHEN NOT isnan(created_utc) AND abs(created_utc) <= 253402300799
              THEN to_timestamp(trunc(created_utc)) END AS created_at,
         date_trunc('second', fetched_at) AS fetched_at, batch_id, listing_pos, selftext
  FROM e),
     valid AS (SELECT * FROM flat WHERE id IS NOT NULL AND length(id) <= 50
                 AND COALESCE(length(community), 0) <= 100 AND COALESCE(length(author), 0) <= 100),
     firsts AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id
                                       ORDER BY fetched_at, batch_id, listing_pos) AS rn FROM valid)
                WHERE rn = 1)"""

CONFORM_RAW_ROWS_SQL = FLAT_LISTINGS_SQL + """
SELECT id, community, post_type, title, author, text_content, url, score, num_comments,
       CAST(upvote_ratio AS DECIMAL(5,2)) AS upvote_ratio,
       CASE WHEN over_18 THEN '1' WHEN NOT over_18 THEN '0' END AS over_18,
       edited, created_at, fetched_at,
       (SELECT CAST(CAST(MAX(fetched_at) AT TIME ZONE 'UTC' AS DATE) + INTERVAL 1 DAY AS TIMESTAMP)
        FROM listings) AS etl_insert_date
FROM valid"""

FLATTEN_POSTS_SQL = FLAT_LISTINGS_SQL + """
SELECT id, community, post_type, title, author, text_content, url, score, num_comments, upvote_ratio,
       over_18, edited, created_at, fetched_at FROM flat"""

QUARANTINE_BAD_LISTINGS_SQL = FLAT_LISTINGS_SQL + """
SELECT batch_id, listing_pos, id,
       CASE WHEN id IS NULL THEN 'null_id' WHEN length(id) > 50 THEN 'long_id' ELSE 'long_value' END AS reason
FROM flat WHERE id IS NULL OR length(id) > 50 OR COALESCE(length(community), 0) > 100
             OR COALESCE(length(author), 0) > 100"""

FIRST_WINS_DEDUP_SQL = FLAT_LISTINGS_SQL + """
SELECT id, community, title, text_content, score, num_comments, edited, created_at, fetched_at,
       batch_id, listing_pos FROM firsts"""

INSERT_IF_ABSENT_SQL = FLAT_LISTINGS_SQL + """
SELECT id, community, title, text_content, score, num_comments, edited, created_at, fetched_at,
       batch_id, listing_pos FROM firsts f WHERE NOT EXISTS (SELECT 1 FROM raw_posts r WHERE r.id = f.id)"""

COMMUNITY_FILTER_SQL = """
SELECT * FROM listings WHERE community IN (SELECT community FROM communities WHERE tracked)"""

NEWEST_PER_COMMUNITY_SQL = FLAT_LISTINGS_SQL + """
SELECT community, id, created_at, rank FROM (
  SELECT community, id, created_at, CAST(ROW_NUMBER() OVER (PARTITION BY community
         ORDER BY created_at DESC NULLS LAST, id) AS INTEGER) AS rank FROM firsts) WHERE rank <= 10000"""

INGEST_LAG_STATS_SQL = FLAT_LISTINGS_SQL + """,
     lag AS (SELECT community, (epoch(fetched_at) - epoch(created_at)) / 3600.0 AS h
             FROM firsts WHERE created_at IS NOT NULL)
SELECT community, COUNT(*) AS n_posts, ROUND(AVG(h), 2) AS avg_lag_hours, ROUND(MAX(h), 2) AS max_lag_hours,
       COUNT(*) FILTER (WHERE h > 168) AS n_late
FROM lag GROUP BY community"""

SCORE_GROWTH_SQL = FLAT_LISTINGS_SQL + """,
     o AS (SELECT id, score, num_comments, batch_id,
                  ROW_NUMBER() OVER (PARTITION BY id ORDER BY fetched_at, batch_id, listing_pos) AS a,
                  ROW_NUMBER() OVER (PARTITION BY id ORDER BY fetched_at DESC, batch_id DESC,
                                     listing_pos DESC) AS z FROM valid)
SELECT id, COUNT(DISTINCT batch_id) AS n_fetches,
       MAX(score) FILTER (WHERE a = 1) AS first_score, MAX(score) FILTER (WHERE z = 1) AS last_score,
       MAX(num_comments) FILTER (WHERE a = 1) AS first_comments,
       MAX(num_comments) FILTER (WHERE z = 1) AS last_comments,
       MAX(score) FILTER (WHERE z = 1) - MAX(score) FILTER (WHERE a = 1) AS vote_growth
FROM o GROUP BY id HAVING COUNT(DISTINCT batch_id) >= 2"""

EDIT_ACTIVITY_SQL = FLAT_LISTINGS_SQL + """,
     p AS (SELECT community, id,
                  MAX(edited) FILTER (WHERE edited > TIMESTAMPTZ '1970-01-01 00:00:01+00') AS t,
                  MIN(created_at) AS c FROM valid GROUP BY community, id)
SELECT community, COUNT(*) AS n_posts, COUNT(t) AS n_edited,
       ROUND(100.0 * COUNT(t) / COUNT(*), 2) AS pct_edited,
       ROUND(AVG((epoch_us(t) - epoch_us(c)) / 60000000.0), 2) AS avg_minutes_to_edit
FROM p GROUP BY community"""

BODY_KIND_SUMMARY_SQL = FLAT_LISTINGS_SQL + """
SELECT community, CASE WHEN selftext IS NULL THEN 'missing' WHEN selftext = '' THEN 'link'
                       WHEN selftext = '[deleted]' THEN 'deleted' WHEN selftext = '[removed]' THEN 'removed'
                       WHEN regexp_full_match(selftext, '""" + _WS_RE2 + """+') THEN 'blank'
                       WHEN length(selftext) <= 20 THEN 'short' ELSE 'scorable' END AS kind,
       COUNT(*) AS n_posts
FROM firsts GROUP BY 1, 2"""

# First fetched version of each valid post, shared by the SQL below.
_FIRST_VERSIONS_SQL = """
WITH f AS (SELECT id, community, selftext, over_18, created_utc, author.name AS author,
                  date_trunc('second', fetched_at) AS fa, batch_id, listing_pos
           FROM listings
           WHERE id IS NOT NULL AND length(id) <= 50 AND COALESCE(length(community), 0) <= 100
             AND COALESCE(length(author.name), 0) <= 100),
     k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY fa, batch_id, listing_pos) AS rn FROM f),
     p AS (SELECT *, to_timestamp(trunc(created_utc)) AS created_at FROM k WHERE rn = 1)"""

LATEST_POST_SNAPSHOT_SQL = FLAT_LISTINGS_SQL + """,
     lat AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY fetched_at DESC, batch_id DESC,
                                                        listing_pos DESC) AS z FROM valid) WHERE z = 1),
     j AS (SELECT COALESCE(r.id, l.id) AS id, r.id IS NOT NULL AS in_prior,
                  l.id IS NOT NULL AND (r.id IS NULL OR COALESCE(l.fetched_at > r.fetched_at, FALSE)) AS pick,
                  r.community AS r_community, r.created_at AS r_created, r.score AS r_score,
                  r.num_comments AS r_comments, r.upvote_ratio AS r_ratio, r.edited AS r_edited,
                  r.fetched_at AS r_fetched, l.score AS l_score, l.num_comments AS l_comments,
                  l.upvote_ratio AS l_ratio, l.edited AS l_edited, l.fetched_at AS l_fetched
           FROM raw_posts r FULL JOIN lat l ON l.id = r.id)
SELECT j.id,
       CASE WHEN in_prior THEN r_community ELSE f.community END AS community,
       CASE WHEN in_prior THEN r_created ELSE f.created_at END AS created_at,
       CASE WHEN pick THEN l_score ELSE r_score END AS score,
       CASE WHEN pick THEN l_comments ELSE r_comments END AS num_comments,
       CASE WHEN pick THEN CAST(l_ratio AS DECIMAL(5,2)) ELSE r_ratio END AS upvote_ratio,
       CASE WHEN pick THEN l_edited ELSE r_edited END AS edited,
       CASE WHEN pick THEN l_fetched ELSE r_fetched END AS fetched_at
FROM j LEFT JOIN firsts f ON f.id = j.id"""

RISING_POSTS_SQL = FLAT_LISTINGS_SQL + """,
     pb AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id, batch_id ORDER BY fetched_at, listing_pos) AS r
                           FROM valid WHERE score IS NOT NULL) WHERE r = 1),
     st AS (SELECT id, community, fetched_at, score,
                   LAG(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at, batch_id) AS pa,
                   LAG(score) OVER (PARTITION BY id ORDER BY fetched_at, batch_id) AS ps FROM pb),
     pp AS (SELECT id, MIN(community) AS community, COUNT(*) AS n_fetches,
                   MAX(CASE WHEN epoch(fetched_at) - epoch(pa) > 0
                            THEN (score - ps) / ((epoch(fetched_at) - epoch(pa)) / 3600.0) END) AS m
            FROM st GROUP BY id)
SELECT community, rank, id, ROUND(m, 2) AS max_votes_per_hour, n_fetches FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY community ORDER BY m DESC, id) AS INTEGER) AS rank
  FROM pp WHERE m IS NOT NULL) WHERE rank <= 10"""

DAILY_POST_VOLUME_SQL = _FIRST_VERSIONS_SQL + """
SELECT community, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(DISTINCT id) AS n_posts,
       COUNT(*) FILTER (WHERE selftext <> '' AND length(selftext) > 20) AS n_with_body,
       COUNT(*) FILTER (WHERE over_18) AS n_over_18
FROM p WHERE created_utc IS NOT NULL GROUP BY 1, 2"""

TOP_AUTHORS_PER_COMMUNITY_SQL = _FIRST_VERSIONS_SQL + """,
     c AS (SELECT community, author, COUNT(DISTINCT id) AS n_posts FROM p WHERE author IS NOT NULL GROUP BY 1, 2)
SELECT community, author, n_posts, rank FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY community ORDER BY n_posts DESC, author) AS INTEGER) AS rank
  FROM c) WHERE rank <= 10"""

LATE_POSTS_REPORT_SQL = _FIRST_VERSIONS_SQL + """
SELECT id, community, created_at, fa AS first_fetched_at,
       CAST(FLOOR((epoch(fa) - epoch(created_at)) / 86400) AS INTEGER) AS lag_days
FROM p WHERE created_utc IS NOT NULL AND epoch(fa) - epoch(created_at) > 7 * 86400"""


def flat_valid(listings: DataFrame, keep: tuple[str, ...] = ingest.PROVENANCE) -> DataFrame:
    """Flattened listing rows minus quarantined ones."""
    return ingest.valid_rows(ingest.flatten_listings(listings, keep))


def first_versions(listings: DataFrame, keep: tuple[str, ...] = ingest.PROVENANCE,
                   cols: tuple[str, ...] | None = None) -> DataFrame:
    """First fetched version of every valid post.

    ``cols`` names the columns a report needs besides the key and the
    arrival order; only those travel through the deduplicating shuffle
    (the ordering struct would otherwise keep every column, text included).
    """
    rows = flat_valid(listings, keep)
    if cols is not None:
        rows = rows.select("id", *ingest.ARRIVAL_ORDER, *[c for c in cols if c not in ("id", *ingest.ARRIVAL_ORDER)])
    return ingest.first_wins(rows)


# ---------------------------------------------------------------------------
# Per-post reports
# ---------------------------------------------------------------------------

def top_authors_per_community(listings: DataFrame, k: int = 10) -> DataFrame:
    """Most prolific non-NULL authors per community, by distinct posts."""
    posts = first_versions(listings, cols=("community", "author")).where(F.col("author").isNotNull())
    counts = posts.groupBy("community", "author").agg(F.countDistinct("id").alias("n_posts"))
    ingest.raise_window_limit(listings.sparkSession, k)
    w = Window.partitionBy("community").orderBy(F.col("n_posts").desc(), F.col("author").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("community", "author", "n_posts", "rank")


def daily_post_volume(listings: DataFrame) -> DataFrame:
    """New posts per community and creation day, each post once."""
    posts = first_versions(listings, cols=("community", "created_at", "text_content", "over_18")).where(
        F.col("created_at").isNotNull())
    return posts.groupBy("community", fc.utc_date("created_at").alias("day")).agg(
        F.countDistinct("id").alias("n_posts"),
        fc.count_if(fc.body_passes("text_content")).alias("n_with_body"),
        fc.count_if(F.col("over_18") == F.lit(True)).alias("n_over_18"),
    )


def _lag_seconds() -> F.Column:
    return F.unix_seconds("fetched_at") - F.unix_seconds("created_at")


def ingest_lag_stats(listings: DataFrame, late_hours: int = 168) -> DataFrame:
    """Hours from creation to first fetch per community."""
    posts = first_versions(listings, cols=("community", "created_at")).where(F.col("created_at").isNotNull())
    hours = _lag_seconds().cast("double") / F.lit(3600.0)
    return posts.groupBy("community").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.round(F.avg(hours), 2).alias("avg_lag_hours"),
        F.round(F.max(hours), 2).alias("max_lag_hours"),
        fc.count_if(hours > F.lit(float(late_hours))).alias("n_late"),
    )


def late_posts_report(listings: DataFrame, min_days: int = 7) -> DataFrame:
    """Posts whose first fetch came more than ``min_days`` days after creation."""
    posts = first_versions(listings, cols=("community", "created_at")).where(F.col("created_at").isNotNull())
    lag = _lag_seconds()
    return posts.where(lag > F.lit(min_days * 86400)).select(
        "id", "community", "created_at", F.col("fetched_at").alias("first_fetched_at"),
        F.floor(lag / F.lit(86400)).cast("int").alias("lag_days"))


def score_growth(listings: DataFrame) -> DataFrame:
    """Votes and comments at the first and the last fetch of each post.

    Two aggregations with map-side combine: per (id, batch) first, so
    replayed rows count once, then per id.
    """
    rows = flat_valid(listings)
    order = ["fetched_at", "batch_id", "listing_pos"]
    per_batch = rows.groupBy("id", "batch_id").agg(
        F.min(F.struct(*order, "score", "num_comments")).alias("lo"),
        F.max(F.struct(*order, "score", "num_comments")).alias("hi"))
    per_post = per_batch.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_fetches"), F.min("lo").alias("first"), F.max("hi").alias("last"))
    return per_post.where(F.col("n_fetches") >= 2).select(
        "id", "n_fetches",
        F.col("first.score").alias("first_score"), F.col("last.score").alias("last_score"),
        F.col("first.num_comments").alias("first_comments"),
        F.col("last.num_comments").alias("last_comments"),
        (F.col("last.score") - F.col("first.score")).alias("vote_growth"))


def latest_post_snapshot(prior: DataFrame, listings: DataFrame) -> DataFrame:
    """Upserted snapshot: each post's latest fetched votes, comments, ratio, edit.

    ``prior`` has the snapshot's (or the raw table's) columns. The listings
    side is reduced to one latest and one first row per post (map-side
    combined) before the full outer join, so each side has one row per post.
    A listing row wins when it was fetched later than the prior row, or
    when the post has no prior row; community and creation time stay those
    of the prior row when there is one.
    """
    rows = flat_valid(listings)
    order = ["fetched_at", "batch_id", "listing_pos"]
    per_post = rows.groupBy("id").agg(
        F.max(F.struct(*order, "score", "num_comments", "upvote_ratio", "edited")).alias("latest"),
        F.min(F.struct(*order, "community", "created_at")).alias("first"))
    p = prior.select("id", "community", "created_at", "score", "num_comments",
                     F.col("upvote_ratio").cast("decimal(5,2)").alias("upvote_ratio"),
                     "edited", "fetched_at", F.lit(True).alias("in_prior"))
    j = p.alias("p").join(per_post.alias("l"), "id", "full")
    exists = F.coalesce(F.col("p.in_prior"), F.lit(False))
    later = F.coalesce(F.col("l.latest.fetched_at") > F.col("p.fetched_at"), F.lit(False))
    pick = F.col("l.latest").isNotNull() & (~exists | later)
    return j.select(
        "id",
        F.when(exists, F.col("p.community")).otherwise(F.col("l.first.community")).alias("community"),
        F.when(exists, F.col("p.created_at")).otherwise(F.col("l.first.created_at")).alias("created_at"),
        F.when(pick, F.col("l.latest.score")).otherwise(F.col("p.score")).alias("score"),
        F.when(pick, F.col("l.latest.num_comments")).otherwise(F.col("p.num_comments")).alias("num_comments"),
        F.when(pick, fc.to_money(F.col("l.latest.upvote_ratio")))
        .otherwise(F.col("p.upvote_ratio")).alias("upvote_ratio"),
        F.when(pick, F.col("l.latest.edited")).otherwise(F.col("p.edited")).alias("edited"),
        F.when(pick, F.col("l.latest.fetched_at")).otherwise(F.col("p.fetched_at")).alias("fetched_at"),
    )


def edit_activity(listings: DataFrame) -> DataFrame:
    """Share of posts edited after posting and minutes to the last edit."""
    rows = flat_valid(listings)
    real_edit = F.when(F.col("edited") > F.to_timestamp(F.lit(EPOCH_SECOND_ONE)), F.col("edited"))
    per_post = rows.groupBy("community", "id").agg(
        F.max(real_edit).alias("edit_time"), F.min("created_at").alias("created_at"))
    minutes = (F.unix_micros("edit_time") - F.unix_micros("created_at")).cast("double") / F.lit(60e6)
    return per_post.groupBy("community").agg(
        F.count(F.lit(1)).alias("n_posts"),
        fc.count_if(F.col("edit_time").isNotNull()).alias("n_edited"),
        F.round(F.avg(minutes), 2).alias("avg_minutes_to_edit"),
    ).select("community", "n_posts", "n_edited",
             fc.pct(F.col("n_edited"), F.col("n_posts")).alias("pct_edited"), "avg_minutes_to_edit")


def body_kind_summary(listings: DataFrame) -> DataFrame:
    """Posts per community by kind of body of their first fetched version."""
    posts = first_versions(listings, keep=(*ingest.PROVENANCE, "selftext"), cols=("community", "selftext"))
    s = F.col("selftext")
    kind = (F.when(s.isNull(), "missing").when(s == "", "link").when(s == "[deleted]", "deleted")
            .when(s == "[removed]", "removed").when(s.rlike(f"^{tx.WS}+$"), "blank")
            .when(F.length(s) <= fc.MIN_BODY_CHARS, "short").otherwise("scorable"))
    return posts.groupBy("community", kind.alias("kind")).agg(F.count(F.lit(1)).alias("n_posts"))


# ---------------------------------------------------------------------------
# Landing checks
# ---------------------------------------------------------------------------

def row_digest(frame: DataFrame):
    """SHA-256 of a row's full content (timestamps to the microsecond).

    Equal rows (NULLs equal) have equal digests; different rows collide
    with negligible probability. Grouping on it shuffles 32 bytes per row
    instead of the row's text.
    """
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType)
            else F.col(f.name) for f in frame.schema.fields]
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def duplicate_listing_rows(listings: DataFrame) -> DataFrame:
    """Batches holding repeated rows (equal in every column, NULLs equal)."""
    distinct = listings.groupBy("batch_id", row_digest(listings).alias("_row")).agg(
        F.count(F.lit(1)).alias("copies"))
    per_batch = distinct.groupBy("batch_id").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
        F.min("copies").alias("min_copies"))
    return per_batch.where(F.col("n_rows") > F.col("n_distinct")).select(
        "batch_id", "n_rows", "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"),
        (F.col("min_copies") >= 2).alias("fully_replayed"))


def listing_profile(listings: DataFrame) -> DataFrame:
    """Per-batch counts of rows, posts, NULLs and corrupt values."""
    ratio = F.col("upvote_ratio")
    return listings.groupBy("batch_id").agg(
        F.min("community").alias("community"),
        F.min("fetched_at").alias("fetched_at"),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("id").alias("n_distinct_ids"),
        fc.count_if(F.col("id").isNull()).alias("n_null_id"),
        fc.count_if(F.length("id") > 50).alias("n_long_id"),
        fc.count_if(F.col("created_utc").isNull()).alias("n_null_created"),
        fc.count_if(ratio.isNull() | (ratio < 0) | (ratio > 1)).alias("n_bad_ratio"),
        fc.count_if(F.col("author").isNull() | F.col("author.name").isNull()).alias("n_no_author"),
    )


def orphan_communities(listings: DataFrame, communities: DataFrame) -> DataFrame:
    """Communities fetched but not listed, and tracked ones never fetched."""
    fetched = listings.groupBy("community").agg(F.count(F.lit(1)).alias("n_rows"))
    listed = communities.select("community", "tracked")
    j = fetched.join(listed, "community", "full")
    status = (F.when(F.col("tracked").isNull() & F.col("n_rows").isNotNull(), F.lit("unlisted"))
              .when((F.col("tracked") == F.lit(True)) & F.col("n_rows").isNull(), F.lit("silent")))
    return j.select("community", status.alias("status"),
                    F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")).where(F.col("status").isNotNull())


# ---------------------------------------------------------------------------
# Approximate counts (one pass, bounded memory per group)
# ---------------------------------------------------------------------------

def approx_distinct_authors(listings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per community and fetch day."""
    return listings.groupBy("community", fc.utc_date("fetched_at").alias("day")).agg(
        F.approx_count_distinct("author.name", rsd).cast("double").alias("n_authors_est"))


def approx_distinct_posts_per_day(listings: DataFrame, log_buckets: int = 16) -> DataFrame:
    """Sketch estimate of distinct valid posts fetched per day; with 2**16
    buckets the standard error is about 0.4%."""
    rows = flat_valid(listings)
    return rows.groupBy(fc.utc_date("fetched_at").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", log_buckets)).cast("double").alias("n_posts_est"))


# ---------------------------------------------------------------------------
# Entry points over a folder of tables
# ---------------------------------------------------------------------------

def _l(spark: SparkSession, d: str) -> DataFrame:
    return Tables(spark, d).listings


def flatten_posts_at(spark, d):
    return ingest.flatten_listings(_l(spark, d), keep=())


def quarantine_bad_listings_at(spark, d):
    rejected = ingest.quarantine(ingest.flatten_listings(_l(spark, d)))
    return loads.replace_stage(rejected, fresh_dir(spark, "quarantine"))


def conform_raw_rows_at(spark, d, run_ts=None):
    listings = _l(spark, d)
    ts = run_ts or logical_run_ts(listings, "fetched_at")
    return ingest.conform_raw(flat_valid(listings), to_run_ts(ts))


def first_wins_dedup_at(spark, d):
    return ingest.first_wins_dedup(flat_valid(_l(spark, d)))


def insert_if_absent_at(spark, d):
    t = Tables(spark, d)
    return ingest.insert_if_absent(ingest.first_wins_dedup(flat_valid(t.listings)), t.raw_posts)


def primary_key_check_at(spark, d):
    return ingest.primary_key_check(_l(spark, d))


def community_filter_at(spark, d):
    t = Tables(spark, d)
    return ingest.community_filter(t.listings, t.communities)


def newest_per_community_at(spark, d, n: int = 10000):
    return ingest.newest_per_community(first_versions(_l(spark, d), cols=("community", "created_at")), n)


def top_authors_per_community_at(spark, d):
    return top_authors_per_community(_l(spark, d))


def daily_post_volume_at(spark, d):
    return daily_post_volume(_l(spark, d))


def ingest_lag_stats_at(spark, d):
    return ingest_lag_stats(_l(spark, d))


def late_posts_report_at(spark, d):
    return late_posts_report(_l(spark, d))


def score_growth_at(spark, d):
    return score_growth(_l(spark, d))


def edit_activity_at(spark, d):
    return edit_activity(_l(spark, d))


def body_kind_summary_at(spark, d):
    return body_kind_summary(_l(spark, d))


def duplicate_listing_rows_at(spark, d):
    return duplicate_listing_rows(_l(spark, d))


def listing_profile_at(spark, d):
    return listing_profile(_l(spark, d))


def orphan_communities_at(spark, d):
    t = Tables(spark, d)
    return orphan_communities(t.listings, t.communities)


def approx_distinct_authors_at(spark, d):
    return approx_distinct_authors(_l(spark, d))


def approx_distinct_posts_per_day_at(spark, d):
    return approx_distinct_posts_per_day(_l(spark, d))


def latest_post_snapshot_at(spark, d, root: str | None = None):
    """Upsert the listings into a snapshot whose prior state is the raw table.

    The merged snapshot is written as a new table version (readers switch
    only after the write) and read back.
    """
    from postmood.operators import loads
    t = Tables(spark, d)
    merged = latest_post_snapshot(t.raw_posts, t.listings)
    folder = loads.replace_table(merged, root or fresh_dir(spark, "snapshot"), "post_snapshot")
    return spark.read.parquet(folder)


def rising_posts(listings: DataFrame, k: int = 10) -> DataFrame:
    """Per community, the ``k`` posts whose votes grew fastest between two
    consecutive fetches, in votes per hour.

    One row per (post, fetch) first (exact repeats collapse), then a window
    per post over its fetches; a post has at most one row per fetch, so the
    window's groups stay small. The per-community top ``k`` is limited
    below the shuffle.
    """
    rows = flat_valid(listings).where(F.col("score").isNotNull())
    per_fetch = rows.groupBy("id", "batch_id").agg(
        F.min(F.struct("fetched_at", "listing_pos", "score", "community")).alias("r"))
    w = Window.partitionBy("id").orderBy(F.col("r.fetched_at"), F.col("batch_id"))
    steps = per_fetch.select(
        "id", F.col("r.community").alias("community"), F.col("r.fetched_at").alias("fetched_at"),
        F.col("r.score").alias("score"),
        F.lag("r.fetched_at").over(w).alias("prev_at"), F.lag("r.score").over(w).alias("prev_score"))
    hours = (F.unix_seconds("fetched_at") - F.unix_seconds("prev_at")).cast("double") / F.lit(3600.0)
    rate = F.when(hours > 0, (F.col("score") - F.col("prev_score")).cast("double") / hours)
    per_post = steps.groupBy("id").agg(
        F.min("community").alias("community"), F.max(rate).alias("max_votes_per_hour"),
        F.count(F.lit(1)).alias("n_fetches")).where(F.col("max_votes_per_hour").isNotNull())
    ingest.raise_window_limit(listings.sparkSession, k)
    top = Window.partitionBy("community").orderBy(F.col("max_votes_per_hour").desc(), F.col("id").asc())
    ranked = per_post.withColumn("rank", F.row_number().over(top).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "community", "rank", "id", F.round("max_votes_per_hour", 2).alias("max_votes_per_hour"), "n_fetches")


def rising_posts_at(spark, d):
    return rising_posts(_l(spark, d))
