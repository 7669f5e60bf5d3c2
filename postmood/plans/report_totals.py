"""Stored totals that keep the dashboard from reading the whole analytics table.

A load adds one small file: its posts counted per day, community and label.
The totals are the sum over all loads, each taken from the latest file that
covers it. Applying a load again therefore changes nothing, and applying it
with corrected rows, or none, replaces what it had added before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postmood.functions import columns as fc
from postmood.operators import loads
from postmood.operators.sizing import broadcast_if_small
from postmood.session import ensure_utc, fresh_dir
from postmood.sources.tables import Tables

STORED = ("load date, day date, community string, sentiment_score_flag string, n_posts bigint, n_scored bigint, "
          "sum_sentiment decimal(18,2)")

# Independent SQL (DuckDB) of the totals over all loads; tests compare.
REPORT_TOTALS_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, community, sentiment_score_flag, COUNT(*) AS n_posts,
       CAST(SUM(sentiment_score) AS DECIMAL(18,2)) AS sum_sentiment
FROM analytics_posts GROUP BY 1, 2, 3"""


def apply_loads(rows: DataFrame, covered: list[dt.date], root: str) -> None:
    """Bring the totals under ``root`` up to date with the loads of the days
    ``covered``. ``rows`` are the posts of exactly these loads in the analytics
    table's form; a load without rows counts as empty.
    """
    spark = rows.sparkSession
    counted = rows.groupBy(F.to_date("etl_insert_date").alias("load"), F.to_date("created_at").alias("day"), "community", "sentiment_score_flag").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count("sentiment_score").alias("n_scored"), F.sum("sentiment_score").cast("decimal(18,2)").alias("sum_sentiment"))
    # One empty row per load tells that this file covers it, posts or not.
    marks = spark.createDataFrame([(day,) for day in covered], "load date")
    known = counted.join(F.broadcast(marks), "load", "left_semi")
    loads.replace_table(known.unionByName(marks.withColumn("n_posts", F.lit(0).cast("long")), allowMissingColumns=True), root, "loads")


def stored_totals(spark: SparkSession, root: str) -> DataFrame:
    """Posts and exact sum of scores per day, community and label."""
    folders = loads.all_versions(spark, root, "loads")
    if folders:
        stored = spark.read.schema(f"{STORED}, v int").option("basePath", f"{root}/loads").parquet(*folders)
    else:
        stored = spark.createDataFrame([], f"{STORED}, v int")
    latest = F.max("v").over(Window.partitionBy("load"))
    return (stored.withColumn("latest", latest).where("v = latest and n_posts > 0")
            .groupBy("day", "community", "sentiment_score_flag")
            .agg(F.sum("n_posts").alias("n_posts"), F.sum("n_scored").alias("n_scored"), F.sum("sum_sentiment").cast("decimal(18,2)").alias("sum_sentiment")))


def sentiment_distribution(totals: DataFrame) -> DataFrame:
    """The dashboard's share of posts per label, from the totals."""
    counts = totals.groupBy("sentiment_score_flag").agg(F.sum("n_posts").alias("n_posts"))
    return counts.select("sentiment_score_flag", "n_posts", fc.pct(F.col("n_posts"), F.sum("n_posts").over(Window.partitionBy())).alias("pct"))


def sentiment_over_time(totals: DataFrame, grain: str = "day") -> DataFrame:
    """The dashboard's posts, mean score and labels per period and community, from the totals."""
    labels = [F.coalesce(F.sum(F.when(F.col("sentiment_score_flag") == label, F.col("n_posts"))), F.lit(0)).alias(f"n_{label.lower()}") for label in fc.LABELS]
    return totals.groupBy(F.to_date(F.date_trunc(grain, "day")).alias("period"), "community").agg(
        F.sum("n_posts").alias("n_posts"), F.round(F.sum("sum_sentiment").cast("double") / F.sum("n_scored"), 4).alias("avg_sentiment"), *labels)


def keep_totals(rows: DataFrame, covered: list[dt.date], root: str) -> DataFrame:
    """Apply the loads and publish both reports under ``root`` again, from the
    totals alone; returns the totals."""
    spark = rows.sparkSession
    apply_loads(rows, covered, root)
    totals = stored_totals(spark, root)
    loads.replace_stage(sentiment_distribution(totals), f"{root}/sentiment_distribution")
    loads.replace_stage(sentiment_over_time(totals), f"{root}/sentiment_over_time")
    return totals.drop("n_scored")


def report_totals_upkeep_at(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Totals of a stored analytics table: its history at once, then the loads
    of its last week day by day, as the daily job would add them."""
    ensure_utc(spark)
    posts, root = Tables(spark, tables_dir).analytics_posts, root or fresh_dir(spark, "report_totals")
    load = F.to_date("etl_insert_date")
    days = sorted(r.load for r in posts.select(load.alias("load")).distinct().collect())
    apply_loads(posts, days[:-7], root)
    for day in days[-7:]:
        apply_loads(posts.where(load == F.lit(day)), [day], root)
    return keep_totals(posts.where(load == F.lit(days[-1])) if days else posts, days[-1:], root)
