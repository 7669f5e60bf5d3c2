"""Append-only Parquet targets with first-write-wins semantics.

A target is a Parquet folder. Loads append only rows whose key the target
does not hold yet, so a rerun, a replayed batch or a retry after a failure
adds nothing twice. There must be one writer per target at a time: Parquet
has no unique constraint, the anti-join is what enforces the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmood.operators.ingest import insert_if_absent
from postmood.session import path_exists


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty target with ``schema`` if ``path`` holds none."""
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def read_target(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def append_unseen(spark: SparkSession, batch: DataFrame, path: str, schema: T.StructType,
                  key: str, archived: DataFrame | None = None) -> None:
    """Append the rows of ``batch`` (unique by ``key``) that ``path`` lacks.

    Columns are matched by name and cast to the target's types. Keys of
    ``archived``, rows that have left the target, count as stored.
    """
    ensure_table(spark, path, schema)
    stored = read_target(spark, path, schema).select(key)
    if archived is not None:
        stored = stored.union(archived.select(key))
    new = insert_if_absent(batch, stored, key)
    conformed = new.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    conformed.write.mode("append").parquet(path)


def replace_stage(frame: DataFrame, path: str) -> DataFrame:
    """Publish ``frame`` as the new version of a staging folder and read it back.

    The stage is replaced logically, never deleted: each run writes the next
    version folder under ``path`` (see :func:`replace_table`) and readers
    take the newest committed one. Reading the written files back cuts the
    lineage: later steps start from the stage, not from a recomputation.
    """
    folder = replace_table(frame, path, "")
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def read_stage(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The current version of a stage written by :func:`replace_stage`."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(current_version(spark, path, ""))


def write_once(frame: DataFrame, path: str) -> bool:
    """Write ``frame`` to ``path`` unless a committed write is already there.

    For outputs that a replayed micro-batch would write again with the same
    content: the replay finds the earlier commit and writes nothing; an
    uncommitted attempt left by a crash is superseded by a fresh version.
    Returns whether it wrote.
    """
    spark = frame.sparkSession
    if _versions(spark, path, "", committed=True):
        return False
    replace_table(frame, path, "")
    return True


def committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """The current version folder of every ``parent/<part>`` written with
    :func:`write_once` or :func:`replace_stage`."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(parent)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return []
    out = []
    for status in fs.listStatus(base):
        if status.isDirectory():
            part = f"{parent}/{status.getPath().getName()}"
            if _versions(spark, part, "", committed=True):
                out.append(current_version(spark, part, ""))
    return out


def _table_dir(root: str, name: str) -> str:
    return f"{root}/{name}" if name else root


def _versions(spark: SparkSession, root: str, name: str, committed: bool) -> list[int]:
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(_table_dir(root, name))
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return []
    out = []
    for status in fs.listStatus(base):
        folder = status.getPath().getName()
        if not folder.startswith("v=") or not folder[2:].isdigit():
            continue
        if committed and not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        out.append(int(folder[2:]))
    return sorted(out)


def replace_table(frame: DataFrame, root: str, name: str) -> str:
    """Write a complete new version of a table and return its folder.

    Versions are folders ``<root>/<name>/v=<n>``; a version counts once its
    write has committed (its ``_SUCCESS`` marker exists), and readers take
    the highest committed one. A reader therefore never sees a partial
    table, a failed write leaves the previous version current, and nothing
    is deleted or renamed.
    """
    spark = frame.sparkSession
    version = 1 + max(_versions(spark, root, name, committed=False) or [0])
    target = f"{_table_dir(root, name)}/v={version}"
    frame.write.mode("errorifexists").parquet(target)
    return target


def current_version(spark: SparkSession, root: str, name: str) -> str:
    """Folder of the newest committed version written by :func:`replace_table`."""
    committed = _versions(spark, root, name, committed=True)
    if not committed:
        raise FileNotFoundError(f"no committed version of {name} under {root}")
    return f"{_table_dir(root, name)}/v={committed[-1]}"


def all_versions(spark: SparkSession, root: str, name: str = "") -> list[str]:
    """Folders of every committed version, oldest first, for tables whose
    versions add to one another."""
    return [f"{_table_dir(root, name)}/v={version}" for version in _versions(spark, root, name, committed=True)]
