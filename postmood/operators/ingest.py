"""Listing ingestion: flatten, validate, conform and deduplicate posts.

All operators are DataFrame -> DataFrame and partition-agnostic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postmood import schemas
from postmood.functions import columns as fc
from postmood.operators.sizing import broadcast_if_small

# Order that decides which fetched version of a post is "first".
ARRIVAL_ORDER = ("fetched_at", "batch_id", "listing_pos")

# Quarantine reasons, checked in this order.
NULL_ID, LONG_ID, LONG_VALUE = "null_id", "long_id", "long_value"

# Listing provenance carried next to the 14 flat columns.
PROVENANCE = ("batch_id", "listing_pos")


def community_filter(listings: DataFrame, communities: DataFrame) -> DataFrame:
    """Keep listing rows of tracked communities; unknown communities are not tracked.

    The community list is small and broadcast after a size check; a
    left-semi join keeps listing rows unchanged, repeats included.
    """
    tracked = broadcast_if_small(
        communities.where(F.col("tracked") == F.lit(True)).select("community").distinct())
    return listings.join(tracked, "community", "left_semi").select(*listings.columns)


def flatten_listings(listings: DataFrame, keep: tuple[str, ...] = PROVENANCE) -> DataFrame:
    """One flat raw-stage row per listing record, plus the ``keep`` columns."""
    selftext = F.col("selftext")
    flat = [
        F.col("id"),
        F.col("community"),
        F.lit("new").alias("post_type"),
        F.col("title"),
        F.col("author.name").alias("author"),
        F.when(selftext != F.lit(""), selftext).alias("text_content"),
        F.col("url"),
        F.col("score"),
        F.col("num_comments"),
        F.col("upvote_ratio"),
        F.col("over_18"),
        fc.edited_timestamp("edited").alias("edited"),
        fc.epoch_to_timestamp("created_utc").alias("created_at"),
        F.date_trunc("second", F.col("fetched_at")).alias("fetched_at"),
    ]
    return listings.select(*flat, *[F.col(c) for c in keep])


def reject_reason(id_col: str = "id") -> Column:
    """Why the raw table cannot accept a flattened row, or NULL if it can."""
    long_value = F.lit(False)
    for name, width in schemas.RAW_VALUE_MAX.items():
        long_value = long_value | F.coalesce(F.length(F.col(name)) > F.lit(width), F.lit(False))
    return (F.when(F.col(id_col).isNull(), F.lit(NULL_ID))
            .when(F.length(F.col(id_col)) > F.lit(schemas.RAW_KEY_MAX), F.lit(LONG_ID))
            .when(long_value, F.lit(LONG_VALUE)))


def with_reject_reason(flat: DataFrame) -> DataFrame:
    return flat.withColumn("reason", reject_reason())


def quarantine(flat: DataFrame) -> DataFrame:
    """Rejected flattened rows: (batch_id, listing_pos, id, reason), repeats kept."""
    return (with_reject_reason(flat).where(F.col("reason").isNotNull())
            .select("batch_id", "listing_pos", "id", "reason"))


def valid_rows(flat: DataFrame) -> DataFrame:
    """Flattened rows the raw table can accept."""
    return with_reject_reason(flat).where(F.col("reason").isNull()).drop("reason")


def conform_raw(flat: DataFrame, run_ts: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Coerce flattened rows to the raw table's columns, by name, plus the ``keep`` columns."""
    return flat.select(
        *[F.col(c) for c in ("id", "community", "post_type", "title", "author", "text_content",
                             "url", "score", "num_comments")],
        fc.to_money("upvote_ratio").alias("upvote_ratio"),
        fc.flag_to_text("over_18").alias("over_18"),
        F.col("edited"), F.col("created_at"), F.col("fetched_at"),
        run_ts.alias("etl_insert_date"), *keep,
    )


def first_wins(flat: DataFrame, key: str = "id", order: tuple[str, ...] = ARRIVAL_ORDER) -> DataFrame:
    """Keep the first row of every key in ``order``; all columns kept.

    Implemented as ``min`` over a struct led by the ordering columns, an
    aggregation with map-side partial combine: a post fetched on many days,
    or a hot key holding a large share of the rows, is reduced inside each
    map task before anything is shuffled.
    """
    rest = [c for c in flat.columns if c != key and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_first")
    out = flat.groupBy(key).agg(first)
    return out.select(key, *[F.col(f"_first.{c}").alias(c) for c in (*order, *rest)]).select(*flat.columns)


def first_wins_dedup(flat_valid: DataFrame) -> DataFrame:
    """First fetched version of each post, with its provenance columns."""
    cols = ["id", "community", "title", "text_content", "score", "num_comments", "edited",
            "created_at", "fetched_at", "batch_id", "listing_pos"]
    return first_wins(flat_valid.select(*cols))


# A batch whose distinct keys number at most this many has them broadcast,
# so the stored table's key column is only scanned, never shuffled.
MAX_BROADCAST_KEYS = 2_000_000


def insert_if_absent(batch: DataFrame, target: DataFrame, key: str = "id",
                     target_key: str | None = None, max_broadcast_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Rows of ``batch`` whose key the target does not hold (exact match).

    Only key columns meet in a join. When the batch has at most
    ``max_broadcast_keys`` distinct keys (counted), they are broadcast and
    the target's key column is filtered against them in a narrow scan (a
    left-semi broadcast join); the stored keys found, at most as many as the
    batch keys, are then broadcast into a left-anti join with the batch. A
    larger batch falls back to a shuffled left-anti join on the key columns.
    """
    tk = target_key or key
    keys = target.select(F.col(tk).alias(key)).where(F.col(key).isNotNull())
    batch_keys = batch.select(key).where(F.col(key).isNotNull()).distinct()
    if batch_keys.limit(max_broadcast_keys + 1).count() <= max_broadcast_keys:
        known = keys.join(F.broadcast(batch_keys), key, "left_semi")
        return batch.join(F.broadcast(known), key, "left_anti")
    return batch.join(keys, key, "left_anti")


def missing_rows(source: DataFrame, target: DataFrame, key: str, target_key: str | None = None,
                 max_broadcast_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Rows of ``source`` (unique by ``key``) whose key ``target`` lacks.

    For two large tables: the anti-join runs on the key columns alone, so
    only keys are shuffled, never the rows' text; the missing keys (counted)
    then pick their rows with a broadcast semi-join, or a shuffled one when
    there are too many.
    """
    tk = target_key or key
    keys = target.select(F.col(tk).alias(key)).where(F.col(key).isNotNull())
    missing = source.select(key).where(F.col(key).isNotNull()).join(keys, key, "left_anti")
    if missing.limit(max_broadcast_keys + 1).count() <= max_broadcast_keys:
        return source.join(F.broadcast(missing), key, "left_semi")
    return source.join(missing, key, "left_semi")


def primary_key_check(frame: DataFrame, key: str = "id") -> DataFrame:
    """NULL keys (one row) and keys occurring more than once, with row counts."""
    counts = frame.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where(F.col(key).isNull() | (F.col("n_rows") > 1))


def raise_window_limit(spark: SparkSession, n: int) -> None:
    """Let the optimizer push a top-``n`` per group below the shuffle.

    With the limit in place each map task keeps at most ``n`` rows per
    group, so a community holding a third of all posts still shuffles only
    ``n`` rows per task.
    """
    key = "spark.sql.optimizer.windowGroupLimitThreshold"
    current = int(spark.conf.get(key, "1000"))
    if n > current:
        spark.conf.set(key, str(n))


def newest_per_community(dedup: DataFrame, n: int = 10000) -> DataFrame:
    """Newest ``n`` posts per community (ties by id; NULL created_at last)."""
    raise_window_limit(dedup.sparkSession, n)
    w = Window.partitionBy("community").orderBy(F.col("created_at").desc_nulls_last(), F.col("id").asc())
    ranked = dedup.select("community", "id", "created_at", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= F.lit(n)).select(
        "community", "id", "created_at", F.col("rank").cast("int").alias("rank"))
