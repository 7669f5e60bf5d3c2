"""Continuous ingestion of landed listing files with Structured Streaming.

Each job reads listing files as a stream with an explicit schema and
processes every micro-batch with ``foreachBatch``. The stored tables are the
state, so posts of any age are accepted (there is no watermark), and a
micro-batch replayed after a restart finds its rows already stored and adds
nothing. Progress lives in the stream's checkpoint folder, so a restart
resumes where it stopped.

Files may land in any order. A post counts as it was first *fetched*, not as
it was first read: every stored row carries its ``version`` (fetch time, batch,
place in the listing), a row is appended when its post is unseen or held in a
later version only, and readers take the earliest version of each post
(:func:`current_raw`, :func:`current_analytics` and the two views). Rows that
were stored without a version, by batch loads, come before all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmood import schemas
from postmood.functions import columns as fc
from postmood.operators import ingest, loads
from postmood.operators.scoring import Scorer
from postmood.operators.sizing import broadcast_if_small
from postmood.plans import etl
from postmood.session import ensure_utc, to_run_ts
from postmood.sources.files import TS_FORMAT

VERSION = T.StructField("version", T.StructType([schemas.LISTING[c] for c in ingest.ARRIVAL_ORDER]))

# The two targets as the stream writes them.
RAW_VERSIONS = T.StructType([*schemas.RAW_TABLE.fields, VERSION])
ANALYTICS_VERSIONS = T.StructType([*schemas.ANALYTICS_TABLE.fields, VERSION])

# State of the daily sentiment view: every valid post read, scored or not.
SEEN_POSTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("community", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("sentiment_score", T.FloatType()),
    T.StructField("sentiment_score_flag", T.StringType()),
    VERSION,
])

# State of the new-post counts.
SEEN_IDS = T.StructType([T.StructField("id", T.StringType()), VERSION])

# Rows read per listing file within one micro-batch (folder epoch=<n>).
BATCH_ROWS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("n_rows", T.LongType()),
])


def listing_stream(spark: SparkSession, landing_dir: str, fmt: str = "json",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed listing files as a stream, explicit schema, oldest files first."""
    ensure_utc(spark)
    reader = spark.readStream.schema(schemas.LISTING).format(fmt).option("latestFirst", "false")
    if fmt == "json":
        reader = reader.option("timestampFormat", TS_FORMAT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_dir).select(*schemas.LISTING_COLUMNS)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _append(rows: DataFrame, path: str, schema: T.StructType) -> None:
    rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]).write.mode("append").parquet(path)


# ---------------------------------------------------------------------------
# Versions of a post
# ---------------------------------------------------------------------------

def first_versions(flat: DataFrame) -> DataFrame:
    """The first valid version of each post of a micro-batch, with its ``version``."""
    return ingest.first_wins(ingest.valid_rows(flat)).withColumn("version", F.struct(*ingest.ARRIVAL_ORDER))


def earliest(*columns: str) -> Column:
    """Aggregate: ``columns`` of the earliest version, as one struct."""
    return F.min(F.struct("version", *columns))


def not_held(rows: DataFrame, held: DataFrame, max_broadcast_keys: int = ingest.MAX_BROADCAST_KEYS) -> DataFrame:
    """Rows (unique by ``id``) that ``held`` lacks or has in a later version only.

    Only ids and versions of ``held`` are read. With few ids in ``rows``
    (counted) they are broadcast, and so are the versions found for them, at
    most one each; otherwise both sides are shuffled on the id.
    """
    known = held.select(F.col("id").alias("_id"), "version")
    ids = rows.select(F.col("id").alias("_id")).distinct()
    few = ids.limit(max_broadcast_keys + 1).count() <= max_broadcast_keys
    if few:
        known = known.join(F.broadcast(ids), "_id", "left_semi")
    known = known.groupBy("_id").agg(earliest().alias("_held")).select("_id", F.col("_held.version").alias("_held"))
    same_or_earlier = F.col("_held").isNull() | (F.col("_held") <= F.col("version"))
    return rows.join(F.broadcast(known) if few else known, (F.col("id") == F.col("_id")) & same_or_earlier, "left_anti")


def current_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw table after a stream: the earliest version of every post."""
    raw = loads.read_target(spark, raw_path, RAW_VERSIONS)
    return _without_superseded(raw, raw, "id").select(*schemas.RAW_TABLE.names)


def current_analytics(spark: SparkSession, raw_path: str, analytics_path: str) -> DataFrame:
    """The analytics table after a stream, without scores of versions that an
    earlier one has replaced, even one whose body is too short for a score."""
    analytics = loads.read_target(spark, analytics_path, ANALYTICS_VERSIONS)
    raw = loads.read_target(spark, raw_path, RAW_VERSIONS)
    return _without_superseded(analytics, raw, "post_id").select(*schemas.ANALYTICS_TABLE.names)


def _without_superseded(rows: DataFrame, raw: DataFrame, key: str) -> DataFrame:
    held = raw.where("version is not null").groupBy(F.col("id").alias("_id")).agg(earliest().alias("_held"))
    return rows.join(held, (F.col(key) == F.col("_id")) & (F.col("_held.version") < F.col("version")), "left_anti")


# ---------------------------------------------------------------------------
# The daily job, continuously
# ---------------------------------------------------------------------------

def unscored(raw: DataFrame, analytics: DataFrame) -> DataFrame:
    """Raw rows whose post's earliest version is worth a score and has none."""
    fails = F.coalesce(~fc.body_passes("text_content"), F.lit(True)).alias("fails")
    posts = raw.select("id", "version", fails).groupBy("id").agg(earliest("fails").alias("_first"))
    worth = posts.where("not _first.fails").select("id", "_first.version")
    missing = not_held(worth, analytics.withColumnRenamed("post_id", "id")).select(
        F.col("id").alias("_id"), F.col("version").alias("_version"))
    return raw.where(fc.body_passes("text_content")).join(
        broadcast_if_small(missing), (F.col("id") == F.col("_id")) & F.col("version").eqNullSafe(F.col("_version")), "left_semi")


def incremental_ingest(spark: SparkSession, stream: DataFrame, communities: DataFrame, scorer: Scorer,
                       raw_path: str, analytics_path: str, stage_dir: str, checkpoint: str,
                       run_ts=None) -> None:
    """Run the daily job on every micro-batch until the landed files are consumed.

    Per micro-batch: tracked rows -> quarantine -> first version per post
    -> append unseen or earlier versions to the raw table -> score what the
    analytics table lacks -> append. The first micro-batch of a run looks for
    missing scores in the whole raw table, which repairs a run that stopped
    between the two appends; later ones only in the rows they added. Read the
    results with :func:`current_raw` and :func:`current_analytics`. Stages are
    versioned per epoch under ``stage_dir``; nothing is deleted.
    """
    loads.ensure_table(spark, raw_path, schemas.RAW_TABLE)
    loads.ensure_table(spark, analytics_path, schemas.ANALYTICS_TABLE)
    caught_up = False

    def handle(batch: DataFrame, epoch: int) -> None:
        nonlocal caught_up
        ts = to_run_ts(run_ts)
        flat = ingest.flatten_listings(ingest.community_filter(batch, communities)).persist()
        loads.write_once(ingest.quarantine(flat), f"{stage_dir}/quarantine/epoch={epoch}")
        new = not_held(first_versions(flat), loads.read_target(spark, raw_path, RAW_VERSIONS))
        added = loads.replace_stage(ingest.conform_raw(new, ts, keep=("version",)), f"{stage_dir}/raw/epoch={epoch}")
        flat.unpersist()
        _append(added, raw_path, RAW_VERSIONS)

        raw = added if caught_up else loads.read_target(spark, raw_path, RAW_VERSIONS)
        todo = unscored(raw, loads.read_target(spark, analytics_path, ANALYTICS_VERSIONS))
        scored = etl.transform_posts(todo, scorer, keep=("version",))
        rows = loads.replace_stage(etl.stored_analytics_rows(scored, ts, keep=("version",)),
                                   f"{stage_dir}/scored/epoch={epoch}")
        _append(rows, analytics_path, ANALYTICS_VERSIONS)
        caught_up = True

    _run(stream, handle, checkpoint)


# ---------------------------------------------------------------------------
# Live views
# ---------------------------------------------------------------------------

def daily_sentiment_stream(spark: SparkSession, stream: DataFrame, scorer: Scorer, state_path: str,
                           checkpoint: str) -> None:
    """Keep every valid post read, with the score of bodies worth one, as state."""
    loads.ensure_table(spark, state_path, SEEN_POSTS)

    def handle(batch: DataFrame, epoch: int) -> None:
        first = first_versions(ingest.flatten_listings(batch)).select(
            "id", "community", fc.utc_date("created_at").alias("day"), "version",
            F.when(fc.body_passes("text_content"), F.col("text_content")).alias("body")).persist()
        new = not_held(first, loads.read_target(spark, state_path, SEEN_POSTS))
        scored = scorer.score_keyed(new, "id", "body")
        flag = F.when(F.col("body").isNotNull(), fc.sentiment_label("sentiment_score"))
        _append(scored.withColumn("sentiment_score_flag", flag), state_path, SEEN_POSTS)
        first.unpersist()

    _run(stream, handle, checkpoint)


def daily_sentiment_view(state: DataFrame) -> DataFrame:
    """Per (day, community) counts over the streaming state; NULL days ignored."""
    posts = state.groupBy("id").agg(
        earliest("community", "day", "sentiment_score", "sentiment_score_flag").alias("post")).select("post.*")
    flag = F.col("sentiment_score_flag")
    return posts.where(F.col("day").isNotNull() & flag.isNotNull()).groupBy("day", "community").agg(
        F.count(F.lit(1)).alias("n_posts"),
        fc.count_if(flag == fc.POSITIVE).alias("n_positive"),
        fc.count_if(flag == fc.NEUTRAL).alias("n_neutral"),
        fc.count_if(flag == fc.NEGATIVE).alias("n_negative"),
        F.round(F.avg(F.col("sentiment_score").cast("double")), 4).alias("avg_sentiment"))


def new_posts_stream(spark: SparkSession, stream: DataFrame, seen_path: str, rows_dir: str,
                     checkpoint: str) -> None:
    """Per micro-batch: rows read per listing file, and versions of unseen posts.

    Row counts are written once per epoch (a replayed epoch finds its
    committed counts and writes nothing).
    """
    loads.ensure_table(spark, seen_path, SEEN_IDS)

    def handle(batch: DataFrame, epoch: int) -> None:
        loads.write_once(batch.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_rows")),
                         f"{rows_dir}/epoch={epoch}")
        first = first_versions(ingest.flatten_listings(batch)).select("id", "version").persist()
        _append(not_held(first, loads.read_target(spark, seen_path, SEEN_IDS)), seen_path, SEEN_IDS)
        first.unpersist()

    _run(stream, handle, checkpoint)


def new_posts_view(spark: SparkSession, seen_path: str, rows_dir: str) -> DataFrame:
    """Per listing file: rows read (replays included) and posts it introduced."""
    folders = loads.committed_folders(spark, rows_dir)
    rows = (spark.read.schema(BATCH_ROWS).parquet(*folders) if folders
            else spark.createDataFrame([], BATCH_ROWS))
    per_batch = rows.groupBy("batch_id").agg(F.sum("n_rows").alias("n_rows"))
    firsts = loads.read_target(spark, seen_path, SEEN_IDS).groupBy("id").agg(earliest().alias("post"))
    new = firsts.groupBy(F.col("post.version.batch_id").alias("_batch")).agg(F.count(F.lit(1)).alias("n_new"))
    return per_batch.join(new, F.col("batch_id").eqNullSafe(F.col("_batch")), "left").select(
        "batch_id", "n_rows", F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new"))
