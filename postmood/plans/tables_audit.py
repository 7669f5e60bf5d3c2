"""Checks across the raw and analytics tables and accounting of a daily run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.functions import columns as fc
from postmood.operators import ingest
from postmood.operators.sizing import broadcast_if_small
from postmood.plans.listings import row_digest
from postmood.sources.tables import Tables

MISSING, ORPHAN, SHOULD_NOT, MISMATCH = ("missing_in_analytics", "orphan_in_analytics",
                                         "should_not_be_scored", "field_mismatch")
COPIED = ("title", "text_content", "community", "created_at", "score")

# Independent SQL (DuckDB) stating what the load audit returns; tests compare.
LOAD_AUDIT_SQL = """
WITH r AS (SELECT CAST(etl_insert_date AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS n_raw
           FROM raw_posts GROUP BY 1),
     a AS (SELECT CAST(etl_insert_date AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS n_analytics
           FROM analytics_posts GROUP BY 1)
SELECT COALESCE(r.day, a.day) AS day, COALESCE(n_raw, 0) AS n_raw, COALESCE(n_analytics, 0) AS n_analytics
FROM r FULL JOIN a ON r.day = a.day"""


RAW_ANALYTICS_RECONCILIATION_SQL = """
WITH j AS (SELECT COALESCE(r.id, a.post_id) AS post_id, r.id IS NOT NULL AS in_raw, a.post_id IS NOT NULL AS in_a,
                  r.text_content IS NOT NULL AND length(r.text_content) > 20 AS ok,
                  r.title IS DISTINCT FROM a.title OR r.text_content IS DISTINCT FROM a.text_content
                  OR r.community IS DISTINCT FROM a.community OR r.created_at IS DISTINCT FROM a.created_at
                  OR r.score IS DISTINCT FROM a.score AS differs
           FROM raw_posts r FULL JOIN analytics_posts a ON a.post_id = r.id)
SELECT post_id, 'missing_in_analytics' AS status FROM j WHERE in_raw AND ok AND NOT in_a
UNION ALL SELECT post_id, 'orphan_in_analytics' FROM j WHERE in_a AND NOT in_raw
UNION ALL SELECT post_id, 'should_not_be_scored' FROM j WHERE in_a AND in_raw AND NOT ok
UNION ALL SELECT post_id, 'field_mismatch' FROM j WHERE in_a AND in_raw AND differs"""


LOAD_RUN_SUMMARY_SQL = """
WITH l AS (SELECT *, COALESCE(community IN (SELECT community FROM communities WHERE tracked), FALSE) AS trk
           FROM listings),
     f AS (SELECT id, trk, CASE WHEN selftext <> '' THEN selftext END AS body,
                  date_trunc('second', fetched_at) AS fa, batch_id, listing_pos,
                  (id IS NULL OR length(id) > 50 OR COALESCE(length(community), 0) > 100
                   OR COALESCE(length(author.name), 0) > 100) AS rejected
           FROM l),
     v AS (SELECT * FROM f WHERE trk AND NOT rejected),
     firsts AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY fa, batch_id, listing_pos) AS rn
                               FROM v) WHERE rn = 1),
     newf AS (SELECT id, body FROM firsts WHERE NOT EXISTS (SELECT 1 FROM raw_posts r WHERE r.id = firsts.id)),
     after AS (SELECT id, text_content AS body FROM raw_posts UNION ALL SELECT id, body FROM newf),
     todo AS (SELECT id FROM after WHERE body IS NOT NULL AND length(body) > 20
                AND NOT EXISTS (SELECT 1 FROM analytics_posts a WHERE a.post_id = after.id))
SELECT (SELECT COUNT(*) FROM listings) AS n_read,
       (SELECT COUNT(*) FROM l WHERE NOT trk) AS n_untracked,
       (SELECT COUNT(*) FROM f WHERE trk AND rejected) AS n_rejected,
       (SELECT COUNT(*) FROM v) - (SELECT COUNT(*) FROM firsts) AS n_batch_repeats,
       (SELECT COUNT(*) FROM firsts) - (SELECT COUNT(*) FROM newf) AS n_known,
       (SELECT COUNT(*) FROM newf) AS n_raw_inserted,
       (SELECT COUNT(*) FROM todo) AS n_analytics_inserted"""


AUTHOR_COMMUNITY_OVERLAP_SQL = """
WITH p AS (SELECT DISTINCT author, community FROM raw_posts WHERE author IS NOT NULL),
     s AS (SELECT community, COUNT(*) AS n FROM p GROUP BY community),
     sh AS (SELECT a.community AS ca, b.community AS cb, COUNT(*) AS n_shared
            FROM p a JOIN p b ON a.author = b.author AND a.community < b.community
            GROUP BY 1, 2 HAVING COUNT(*) >= 5)
SELECT ca AS community_a, cb AS community_b, n_shared,
       ROUND(n_shared * 1.0 / (sa.n + sb.n - n_shared), 4) AS jaccard
FROM sh JOIN s sa ON sa.community = ca JOIN s sb ON sb.community = cb"""


def raw_analytics_reconciliation(raw: DataFrame, analytics: DataFrame) -> DataFrame:
    """Every (post_id, status) where the two tables disagree."""
    # Only a digest of the compared columns is shuffled, never the texts.
    r = raw.select(F.col("id").alias("post_id"), F.lit(True).alias("in_raw"),
                   fc.body_passes("text_content").alias("ok"), row_digest(raw.select(*COPIED)).alias("r_digest"))
    a = analytics.select("post_id", F.lit(True).alias("in_a"), row_digest(analytics.select(*COPIED)).alias("a_digest"))
    j = r.join(a, "post_id", "full")
    in_raw = F.coalesce(F.col("in_raw"), F.lit(False))
    in_a = F.coalesce(F.col("in_a"), F.lit(False))
    differs = F.col("r_digest") != F.col("a_digest")
    statuses = F.array(
        F.when(in_raw & F.col("ok") & ~in_a, F.lit(MISSING)),
        F.when(in_a & ~in_raw, F.lit(ORPHAN)),
        F.when(in_a & in_raw & ~F.col("ok"), F.lit(SHOULD_NOT)),
        F.when(in_a & in_raw & differs, F.lit(MISMATCH)))
    return j.select("post_id", F.explode(F.array_compact(statuses)).alias("status"))


def load_audit(raw: DataFrame, analytics: DataFrame) -> DataFrame:
    """Rows each daily load inserted into each table, per UTC day."""
    r = raw.groupBy(fc.utc_date("etl_insert_date").alias("day")).agg(F.count(F.lit(1)).alias("n_raw"))
    a = analytics.groupBy(fc.utc_date("etl_insert_date").alias("day")).agg(F.count(F.lit(1)).alias("n_analytics"))
    return r.join(a, "day", "full").select(
        "day", F.coalesce("n_raw", F.lit(0)).cast("long").alias("n_raw"),
        F.coalesce("n_analytics", F.lit(0)).cast("long").alias("n_analytics"))


def author_community_overlap(raw: DataFrame, min_shared: int = 5) -> DataFrame:
    """Community pairs sharing at least ``min_shared`` distinct authors, with Jaccard.

    The distinct (author, community) pairs are joined to themselves on the
    author. Each author yields at most c*(c-1)/2 rows for its c communities,
    a bound set by the size of the community list, not by the data; the
    pair counts are then combined map-side before the shuffle.
    """
    pairs = raw.where(F.col("author").isNotNull()).select("author", "community").distinct()
    sizes = pairs.groupBy("community").agg(F.count(F.lit(1)).alias("n_authors"))
    a, b = pairs.alias("a"), pairs.alias("b")
    shared = (a.join(b, (F.col("a.author") == F.col("b.author")) & (F.col("a.community") < F.col("b.community")))
              .groupBy(F.col("a.community").alias("community_a"), F.col("b.community").alias("community_b"))
              .agg(F.count(F.lit(1)).alias("n_shared"))
              .where(F.col("n_shared") >= min_shared))
    sa, sb = sizes.alias("sa"), sizes.alias("sb")
    j = (shared.join(sa, F.col("community_a") == F.col("sa.community"))
         .join(sb, F.col("community_b") == F.col("sb.community")))
    union = F.col("sa.n_authors") + F.col("sb.n_authors") - F.col("n_shared")
    return j.select("community_a", "community_b", "n_shared",
                    F.round(F.col("n_shared").cast("double") / union, 4).alias("jaccard"))


def load_run_summary(listings: DataFrame, communities: DataFrame, raw: DataFrame,
                     analytics: DataFrame) -> DataFrame:
    """One row accounting for every listings row of a daily run.

    Each count is its own small aggregation; the counts meet as
    (name, value) rows and are turned into one row by a global aggregate.
    """
    tracked = broadcast_if_small(
        communities.where(F.col("tracked") == F.lit(True)).select("community").distinct()
        .withColumn("is_tracked", F.lit(True)))
    flat = ingest.with_reject_reason(ingest.flatten_listings(listings.join(tracked, "community", "left")
                                                             .select(*listings.columns, "is_tracked"),
                                                             keep=(*ingest.PROVENANCE, "is_tracked")))
    is_tracked = F.coalesce(F.col("is_tracked"), F.lit(False))
    row_counts = flat.agg(
        F.count(F.lit(1)).alias("n_read"),
        fc.count_if(~is_tracked).alias("n_untracked"),
        fc.count_if(is_tracked & F.col("reason").isNotNull()).alias("n_rejected"),
        fc.count_if(is_tracked & F.col("reason").isNull()).alias("n_valid"))
    valid = flat.where(is_tracked & F.col("reason").isNull()).select("id", *ingest.ARRIVAL_ORDER, "text_content")
    first = ingest.first_wins(valid)
    known_ids = raw.select(F.col("id").alias("_rid"), F.lit(True).alias("_known"))
    marked = first.join(known_ids, first["id"] == known_ids["_rid"], "left")
    id_counts = marked.agg(F.count(F.lit(1)).alias("n_first"),
                           fc.count_if(F.col("_known").isNotNull()).alias("n_known"))
    new_rows = marked.where(F.col("_known").isNull()).select("id", "text_content")
    after = raw.select("id", "text_content").unionByName(new_rows)
    todo = ingest.missing_rows(after.where(fc.body_passes("text_content")), analytics,
                               key="id", target_key="post_id")
    scored_count = todo.agg(F.count(F.lit(1)).alias("n_analytics_inserted"))

    def as_rows(frame: DataFrame) -> DataFrame:
        return frame.select(F.explode(F.map_from_arrays(
            F.array(*[F.lit(c) for c in frame.columns]),
            F.array(*[F.col(c).cast("long") for c in frame.columns]))).alias("name", "value"))

    long_form = as_rows(row_counts).unionByName(as_rows(id_counts)).unionByName(as_rows(scored_count))
    v = {n: F.max(F.when(F.col("name") == n, F.col("value"))) for n in
         ("n_read", "n_untracked", "n_rejected", "n_valid", "n_first", "n_known", "n_analytics_inserted")}
    wide = long_form.agg(*[c.alias(n) for n, c in v.items()])
    return wide.select(
        "n_read", "n_untracked", "n_rejected",
        (F.col("n_valid") - F.col("n_first")).alias("n_batch_repeats"),
        "n_known", (F.col("n_first") - F.col("n_known")).alias("n_raw_inserted"),
        "n_analytics_inserted")


# ---------------------------------------------------------------------------
# Entry points over a folder of tables
# ---------------------------------------------------------------------------

def raw_analytics_reconciliation_at(spark, d):
    t = Tables(spark, d)
    return raw_analytics_reconciliation(t.raw_posts, t.analytics_posts)


def load_audit_at(spark, d):
    t = Tables(spark, d)
    return load_audit(t.raw_posts, t.analytics_posts)


def author_community_overlap_at(spark, d):
    return author_community_overlap(Tables(spark, d).raw_posts)


def load_run_summary_at(spark, d):
    t = Tables(spark, d)
    return load_run_summary(t.listings, t.communities, t.raw_posts, t.analytics_posts)
