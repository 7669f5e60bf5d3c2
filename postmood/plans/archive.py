"""An archive for old raw posts that no job needs any more.

The raw table grows for ever, and every daily run searches it for posts without
a score. Old posts that have one, or can't get one, move to an archive; what
stays live is small. Loads still treat archived ids as known.

Both parts are listed in one small table of folders. A run writes new folders
and then a new list, so readers change over in one step, and a run that stops
half-way has changed nothing. One run at a time, and no load during it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood import schemas
from postmood.functions import columns as fc
from postmood.operators import ingest, loads
from postmood.operators.sizing import broadcast_if_small
from postmood.session import ensure_utc, fresh_dir, path_exists
from postmood.sources.tables import Tables, table_path

LIVE, ARCHIVE = "live", "archive"

# Independent SQL (DuckDB) stating where each row is after a run; tests compare.
ARCHIVE_RAW_HISTORY_SQL = """
SELECT CASE WHEN etl_insert_date < TIMESTAMPTZ '2025-01-01 00:00:00+00'
             AND (id IN (SELECT post_id FROM analytics_posts) OR COALESCE(length(text_content), 0) <= 20)
            THEN 'archive' ELSE 'live' END AS place, * FROM raw_posts"""


def _folders(spark: SparkSession, root: str, place: str) -> list[str]:
    if not loads.all_versions(spark, f"{root}/parts"):
        return []
    return [r.path for r in loads.read_stage(spark, f"{root}/parts").where(F.col("place") == place).collect()]


def live_path(spark: SparkSession, root: str) -> str:
    """The folder of the live raw table, which loads read and append to."""
    return _folders(spark, root, LIVE)[0]


def archived_posts(spark: SparkSession, root: str) -> DataFrame:
    """All archived posts; none before the first run."""
    folders = _folders(spark, root, ARCHIVE)
    return spark.read.schema(schemas.RAW_TABLE).parquet(*folders) if folders else spark.createDataFrame([], schemas.RAW_TABLE)


def archive_finished(spark: SparkSession, raw_path: str, analytics: DataFrame, root: str, cut_day: str) -> None:
    """Move posts that were stored before ``cut_day`` (UTC) and are finished
    into the archive under ``root``.

    A post is finished if ``analytics`` holds it or its body is not worth a
    score. The first run takes the posts from ``raw_path``, which stays as it
    is; from then on the live table is the one of :func:`live_path`. A run
    that finds nothing to move writes nothing.
    """
    known = _folders(spark, root, LIVE)
    live = loads.read_target(spark, known[0] if known else raw_path, schemas.RAW_TABLE)
    old = F.coalesce(F.col("etl_insert_date") < F.to_timestamp(F.lit(cut_day)), F.lit(False))
    # Few old posts still wait for a score, so their ids go to the rows.
    waiting = ingest.missing_rows(live.where(old & fc.body_passes("text_content")).select("id"), analytics, key="id", target_key="post_id")
    waiting = broadcast_if_small(waiting.select("id", F.lit(True).alias("waiting")))
    if known and live.where(old).select("id").join(waiting, "id", "left_anti").isEmpty():
        return
    place = F.when(old & F.col("waiting").isNull(), ARCHIVE).otherwise(LIVE)
    folder = f"{root}/posts-{uuid.uuid4().hex[:12]}"
    live.join(waiting, "id", "left").select(*live.columns, place.alias("place")).write.partitionBy("place").parquet(folder)
    loads.ensure_table(spark, f"{folder}/place={LIVE}", schemas.RAW_TABLE)
    archived = [path for path in [*_folders(spark, root, ARCHIVE), f"{folder}/place={ARCHIVE}"] if path_exists(spark, path)]
    parts = [(LIVE, f"{folder}/place={LIVE}"), *((ARCHIVE, path) for path in archived)]
    loads.replace_stage(spark.createDataFrame(parts, "place string, path string"), f"{root}/parts")


def archive_raw_history_at(spark: SparkSession, tables_dir: str, cut_day: str = "2025-01-01", root: str | None = None) -> DataFrame:
    """Archive the raw table's finished history; returns both parts as stored."""
    ensure_utc(spark)
    root = root or fresh_dir(spark, "raw-history")
    archive_finished(spark, table_path(tables_dir, "raw_posts"), Tables(spark, tables_dir).analytics_posts, root, cut_day)
    live = loads.read_target(spark, live_path(spark, root), schemas.RAW_TABLE)
    return archived_posts(spark, root).select(F.lit(ARCHIVE).alias("place"), "*").union(live.select(F.lit(LIVE).alias("place"), "*"))
