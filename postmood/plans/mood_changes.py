"""Why and when moods changed: what drives each month's overall sentiment, and
the day on which a community's sentiment shifted for good.

Both reduce the analytics table to one row per community and month or day
first; all that follows works on those few rows. Stored scores have two
decimals, so their sums are exact and results do not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postmood.session import ensure_utc
from postmood.sources.tables import Tables

# Independent SQL (DuckDB) stating what the reports return; tests compare.
SENTIMENT_CHANGE_DRIVERS_SQL = """
WITH a AS (SELECT community, CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month,
                  CAST(sentiment_score AS DOUBLE) AS x FROM analytics_posts WHERE created_at IS NOT NULL),
     m AS (SELECT month, COUNT(*) AS n, AVG(x) AS mean, LAG(month) OVER (ORDER BY month) AS earlier FROM a GROUP BY month),
     c AS (SELECT month, community, COUNT(*) AS n, AVG(x) AS mean FROM a GROUP BY 1, 2),
     k AS (SELECT DISTINCT m.month, m.earlier, c.community FROM m JOIN c ON c.month IN (m.month, m.earlier) WHERE m.earlier IS NOT NULL),
     r AS (SELECT k.month, k.community, COALESCE(b.n, 0) AS n_before, COALESCE(f.n, 0) AS n_after,
                  COALESCE(b.n, 0) / mb.n AS p, COALESCE(f.n, 0) / mf.n AS q, COALESCE(b.mean, f.mean) AS s, COALESCE(f.mean, b.mean) AS t,
                  (mb.mean + mf.mean) / 2 AS middle
           FROM k JOIN m mf ON mf.month = k.month JOIN m mb ON mb.month = k.earlier
           LEFT JOIN c b ON b.month = k.earlier AND b.community IS NOT DISTINCT FROM k.community
           LEFT JOIN c f ON f.month = k.month AND f.community IS NOT DISTINCT FROM k.community)
SELECT month, community, n_before, n_after, (p + q) / 2 * (t - s) AS mood_effect, (q - p) * ((s + t) / 2 - middle) AS mix_effect FROM r"""

LASTING_MOOD_CHANGE_SQL = """
WITH a AS (SELECT community, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, CAST(sentiment_score AS DOUBLE) AS x
           FROM analytics_posts WHERE created_at IS NOT NULL),
     c AS (SELECT community, var_pop(x) * COUNT(*) AS squares FROM a GROUP BY community HAVING MIN(x) < MAX(x)),
     d AS (SELECT DISTINCT community, day FROM a),
     s AS (SELECT d.community, d.day, any_value(c.squares) AS squares,
                  COUNT(*) FILTER (WHERE a.day < d.day) AS n_before, COUNT(*) FILTER (WHERE a.day >= d.day) AS n_after,
                  AVG(x) FILTER (WHERE a.day < d.day) AS avg_before, AVG(x) FILTER (WHERE a.day >= d.day) AS avg_after
           FROM d JOIN a ON a.community IS NOT DISTINCT FROM d.community JOIN c ON c.community IS NOT DISTINCT FROM d.community
           GROUP BY d.community, d.day),
     r AS (SELECT *, n_before * n_after / (n_before + n_after) * (avg_after - avg_before) ** 2 / squares AS strength
           FROM s WHERE n_before >= 10 AND n_after >= 10)
SELECT community, day AS change_day, n_before, n_after, avg_before, avg_after, strength FROM r
QUALIFY ROW_NUMBER() OVER (PARTITION BY community ORDER BY round(strength, 12) DESC, day) = 1"""


def sentiment_change_drivers(analytics: DataFrame) -> DataFrame:
    """Split each month's change in mean sentiment between the communities.

    A month (UTC) is compared with the latest earlier one that has posts. Per
    community, ``mood_effect`` is what the change of its own mean contributes,
    ``mix_effect`` what the change of its share of posts does; over a month
    they sum to the change of the overall mean. Without posts in one of the two
    months, a community's mean counts as unchanged. Posts without a creation
    time are left out; a NULL community is one of its own.
    """
    month = F.to_date(F.date_trunc("month", "created_at")).alias("month")
    counted = (analytics.where("created_at is not null").groupBy(month, "community")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("sentiment_score").cast("double").alias("total")))
    # At most one row per calendar month, whatever the size of the table.
    following = counted.select("month").distinct().withColumn("next", F.lead("month").over(Window.orderBy("month")))
    none = F.lit(None)
    after = counted.select("month", "community", F.col("n").alias("n_after"), F.col("total").alias("after"),
                           none.cast("long").alias("n_before"), none.cast("double").alias("before"))
    before = (counted.join(F.broadcast(following), "month").where("next is not null")
              .select(F.col("next").alias("month"), "community", none.cast("long").alias("n_after"), none.cast("double").alias("after"),
                      F.col("n").alias("n_before"), F.col("total").alias("before")))
    zero = lambda name: F.coalesce(F.max(name), F.lit(0)).alias(name)
    pairs = after.union(before).groupBy("month", "community").agg(zero("n_before"), zero("n_after"), F.max("before").alias("before"), F.max("after").alias("after"))

    whole = Window.partitionBy("month")
    everyone = lambda name: F.sum(name).over(whole)
    shares = (pairs.withColumn("all_before", everyone("n_before")).withColumn("all_after", everyone("n_after"))
              .withColumn("middle", (everyone("before") / F.nullif("all_before", F.lit(0)) + everyone("after") / F.col("all_after")) / 2)
              .where("all_before > 0"))
    p, q = F.col("n_before") / F.col("all_before"), F.col("n_after") / F.col("all_after")
    mean_before, mean_after = F.col("before") / F.nullif("n_before", F.lit(0)), F.col("after") / F.nullif("n_after", F.lit(0))
    s, t = F.coalesce(mean_before, mean_after), F.coalesce(mean_after, mean_before)
    return shares.select("month", "community", "n_before", "n_after", ((p + q) / 2 * (t - s)).alias("mood_effect"),
                         ((q - p) * ((s + t) / 2 - F.col("middle"))).alias("mix_effect"))


def lasting_mood_change(analytics: DataFrame, min_posts: int = 10) -> DataFrame:
    """The day that best splits each community's posts into two moods.

    ``strength`` is the share of the scores' variance that the split explains.
    Both sides need ``min_posts`` posts; the earliest of equally strong days
    counts. Communities without such a day, or with a single score throughout,
    have no row. Posts without a creation time are left out.
    """
    cents = (F.col("sentiment_score") * 100).cast("long")
    days = (analytics.where("created_at is not null and sentiment_score is not null")
            .groupBy("community", F.to_date("created_at").alias("change_day"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(cents).alias("total"), F.sum(cents * cents).alias("squares")))
    community = Window.partitionBy("community")
    earlier = community.orderBy("change_day").rowsBetween(Window.unboundedPreceding, -1)
    splits = (days.select("community", "change_day", F.sum("n").over(earlier).alias("n_before"), F.sum("total").over(earlier).alias("before"),
                          F.sum("n").over(community).alias("n"), F.sum("total").over(community).alias("total"), F.sum("squares").over(community).alias("squares"))
              .withColumn("n_after", F.col("n") - F.col("n_before"))
              .where((F.col("n_before") >= min_posts) & (F.col("n_after") >= min_posts)))
    # In whole numbers up to the last division, so that equal splits tie.
    wide = lambda name: F.col(name).cast("decimal(18,0)")
    apart = (wide("total") * wide("n_before") - wide("n") * wide("before")).cast("double")
    spread = (wide("n") * wide("squares") - wide("total") * wide("total")).cast("double")
    gain = apart * apart / (wide("n_before") * wide("n_after")).cast("double")
    best = F.max_by(F.struct("change_day", "n_before", "n_after", "before", "total", "gain", "spread"),
                    F.struct("gain", (-F.unix_date("change_day")).alias("early")))
    found = (splits.withColumn("gain", gain).withColumn("spread", spread).where("spread > 0")
             .groupBy("community").agg(best.alias("best")).select("community", "best.*"))
    return found.select("community", "change_day", "n_before", "n_after", (F.col("before") / F.col("n_before") / 100).alias("avg_before"),
                        ((F.col("total") - F.col("before")) / F.col("n_after") / 100).alias("avg_after"),
                        (F.col("gain") / F.col("spread")).alias("strength"))


def sentiment_change_drivers_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return sentiment_change_drivers(Tables(spark, tables_dir).analytics_posts)


def lasting_mood_change_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return lasting_mood_change(Tables(spark, tables_dir).analytics_posts)
