"""Physical plans keep the properties the jobs rely on at scale."""

import re

from pyspark.sql import functions as F

from postmood.functions import columns as fc
from postmood.operators import ingest
from postmood.plans import dashboard, listings, tables_audit
from postmood.sources.tables import Tables


def executed(df):
    """The final adaptive plan, after running the query through ``df`` itself."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def planned(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_batch_load_never_shuffles_the_target(spark, sf001):
    t = Tables(spark, sf001)
    batch = ingest.first_wins_dedup(listings.flat_valid(t.listings.where(F.col("batch_id") < 1000000050)))
    plan = planned(ingest.insert_if_absent(batch, t.raw_posts))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan and "LeftSemi" in plan
    assert "SortMergeJoin" not in plan


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    plan = planned(dashboard.top_posts(Tables(spark, sf001).analytics_posts))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_aggregations_combine_map_side(spark, sf001):
    plan = planned(dashboard.community_summary(Tables(spark, sf001).analytics_posts))
    assert plan.count("HashAggregate") >= 2 and "partial_count" in plan


def test_large_batches_fall_back_to_shuffled_joins_with_equal_results(spark, sf001):
    t = Tables(spark, sf001)
    batch = ingest.first_wins_dedup(listings.flat_valid(t.listings))
    small = ingest.insert_if_absent(batch, t.raw_posts)
    large = ingest.insert_if_absent(batch, t.raw_posts, max_broadcast_keys=1)
    # Beyond the checked bound no broadcast is requested: with the planner's
    # own size-based broadcasting off, the join is a shuffled one.
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        plan = planned(ingest.insert_if_absent(batch, t.raw_posts, max_broadcast_keys=1))
    finally:
        spark.conf.set(key, before)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert sorted(r["id"] for r in small.collect()) == sorted(r["id"] for r in large.collect())
    raw = t.raw_posts.where(fc.body_passes("text_content"))
    a = ingest.missing_rows(raw, t.analytics_posts, key="id", target_key="post_id")
    b = ingest.missing_rows(raw, t.analytics_posts, key="id", target_key="post_id", max_broadcast_keys=1)
    assert sorted(r["id"] for r in a.collect()) == sorted(r["id"] for r in b.collect())


def test_listing_limit_is_applied_before_the_shuffle(spark, sf001):
    plan = planned(listings.newest_per_community_at(spark, sf001))
    assert "WindowGroupLimit" in plan and "10000, Partial" in plan


def test_reconciliation_shuffles_no_text(spark, sf001):
    t = Tables(spark, sf001)
    plan = tables_audit.raw_analytics_reconciliation(t.raw_posts, t.analytics_posts)._jdf.queryExecution().optimizedPlan().toString()
    join = plan[plan.index("Join FullOuter"):].splitlines()
    sides = [line for line in join if "Project [" in line][:2]
    assert len(sides) == 2 and all("sha2" in line for line in sides)
    for line in sides:
        while line != (line := re.sub(r"\([^()]*\)", "", line)):  # arguments of functions aren't columns passed on
            pass
        assert "_digest#" in line and "text_content#" not in line
