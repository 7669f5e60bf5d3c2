"""Reading the stored Parquet tables by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postmood import schemas
from postmood.session import ensure_utc

# Explicit read schemas for tables whose layout the jobs depend on.
_SCHEMAS = {
    "listings": schemas.LISTING,
    "raw_posts": schemas.RAW_TABLE,
    "analytics_posts": schemas.ANALYTICS_TABLE,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``.

    Tables with a known layout are read with their explicit schema, so a
    file with an unexpected type fails instead of silently changing types.
    """
    ensure_utc(spark)
    reader = spark.read
    schema = _SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the tables under one folder: ``Tables(spark, d).raw_posts``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)


def texts_table(spark: SparkSession, texts) -> DataFrame:
    """A one-column text table (explicit schema) from Python strings, for
    scoring a handful of sentences by hand; NULLs allowed."""
    return spark.createDataFrame([(t,) for t in texts], schemas.TEXTS)
