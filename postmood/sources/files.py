"""Landed listing files and CSV text files, read with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmood import schemas
from postmood.operators import loads
from postmood.session import ensure_utc

# Microsecond timestamps with offset, so JSON files keep full precision.
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_landed_listings(spark: SparkSession, landing_dir: str, fmt: str = "json") -> DataFrame:
    """All listing records landed under ``<landing_dir>/community=<name>/``.

    The community comes from the folder name; every other column is read
    with the explicit listing schema, never inferred. All files form one
    table, exact repeats kept.
    """
    ensure_utc(spark)
    reader = spark.read.schema(schemas.LISTING_FILE).option("basePath", landing_dir)
    if fmt == "json":
        reader = reader.option("timestampFormat", TS_FORMAT).option("mode", "PERMISSIVE")
    frame = reader.format(fmt).load(landing_dir)
    return frame.select(*schemas.LISTING_COLUMNS)


def read_listing_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every line of the landed JSON files: the listing's columns and
    ``raw_line``, which is NULL for an intact line. A line that is no complete
    record, or has a value of the wrong type, comes back whole in ``raw_line``
    and NULL in all other columns, since none of its fields can be trusted."""
    ensure_utc(spark)
    lines = (spark.read.schema(T.StructType([*schemas.LISTING_FILE.fields, T.StructField("raw_line", T.StringType())]))
             .option("basePath", landing_dir).option("timestampFormat", TS_FORMAT).option("mode", "PERMISSIVE")
             .option("columnNameOfCorruptRecord", "raw_line").json(landing_dir))
    intact = F.col("raw_line").isNull()
    return lines.select("raw_line", *[F.when(intact, F.col(name)).alias(name) for name in schemas.LISTING_COLUMNS])


def load_listing_lines(spark: SparkSession, landing_dir: str, stage_dir: str) -> DataFrame:
    """Read all landed lines once and publish the broken ones, as they landed,
    in the quarantine table ``<stage_dir>/broken_lines``. Returns all lines from
    ``<stage_dir>/listing_lines``; :func:`intact_listings` are the daily job's input."""
    lines = loads.replace_stage(read_listing_lines(spark, landing_dir), f"{stage_dir}/listing_lines")
    loads.replace_stage(lines.where("raw_line is not null").select("raw_line"), f"{stage_dir}/broken_lines")
    return lines


def intact_listings(lines: DataFrame) -> DataFrame:
    """The listing records among landed lines."""
    return lines.where("raw_line is null").select(*schemas.LISTING_COLUMNS)


def land_listings(listings: DataFrame, landing_dir: str, fmt: str = "json") -> None:
    """Write listing records as files per community folder (one landing)."""
    writer = listings.write.mode("append").partitionBy("community")
    if fmt == "json":
        writer = writer.option("timestampFormat", TS_FORMAT).option("ignoreNullFields", "true")
    writer.format(fmt).save(landing_dir)


# CSV dialect: header line, fields quoted with '"' (doubled inside) where
# needed, records may span lines, white space kept as it is. An empty text
# is a quoted empty field; NULL is the token \N, because in a one-column
# file an empty field would be an empty line, which readers skip. A text that
# is itself backslashes and an N gets one backslash more, taken off on reading.
NULL_TOKEN = "\\N"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": NULL_TOKEN,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Texts to score from CSV with a header, one explicit string column ``text``."""
    texts = spark.read.schema(schemas.TEXTS).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)
    return texts.select(F.regexp_replace("text", r"\A\\(\\+N)\z", "$1").alias("text"))


def write_text_csv(texts: DataFrame, path: str) -> None:
    """Write a one-column text table as CSV in the dialect :func:`read_text_csv`
    reads, into a new folder (an existing one is an error, never replaced)."""
    escaped = F.regexp_replace("text", r"\A(\\+N)\z", r"\\$1").alias("text")
    (texts.select(escaped).write.mode("errorifexists").options(**CSV_OPTIONS)
     .option("quoteAll", "false").csv(path))


def union_listings(*frames: DataFrame) -> DataFrame:
    """All rows of several listing tables as one, repeats kept, columns by name."""
    out = frames[0].select(*schemas.LISTING_COLUMNS)
    for f in frames[1:]:
        out = out.unionByName(f.select(*schemas.LISTING_COLUMNS))
    return out
