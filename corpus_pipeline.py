"""Clean and pack a document corpus, stage by stage.

Quality rules drop poor documents, line dedup takes repeated lines out, near
duplicates are reduced to one document each, personal data is masked, and the
rest is packed into training sequences. Every stage is written to the shared
folder and read again by the next one, so a lost executor costs one stage at
most. All stages but the last return the columns of the documents they get.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.llm import line_dedup, near_dedup, packing, pii, quality
from postmood.llm.common import staged
from postmood.operators.sizing import broadcast_if_small
from postmood.session import bound_arrow_batches, fresh_dir


def carried(docs: DataFrame) -> DataFrame:
    """(doc_id, text, own): the text, and all other columns in one. Whatever a
    table's own columns are called, the operators can't clash with them."""
    own = [F.col(f"`{name}`") for name in docs.columns if name != "text"]
    return docs.select("doc_id", "text", F.struct(*own).alias("own"))


def restored(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The table's own columns, with the text as the operators left it."""
    return docs.select(*[F.col("text") if name == "text" else F.col("own")[name].alias(name) for name in columns])


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and are mostly content. The
    model is trained on labelled documents of the corpus as it came in."""
    bound_arrow_batches(spark)
    corpus = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = quality.train_line_model(corpus, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return restored(quality.judge(carried(docs), model).where("kept"), docs.columns)


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that an earlier document has; documents that consist of
    such lines only are dropped."""
    bound_arrow_batches(spark)
    left = line_dedup.drop_repeated_lines(carried(docs))
    return restored(left.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")), docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the
    smallest id. Repeated rows are reduced to one; texts that share an id are
    judged one by one. Documents without an id go by a hash of their text that
    is larger than usual ids, so those with an id are kept first."""
    bound_arrow_batches(spark)
    hashed = F.xxhash64("text").bitwiseAND(F.lit(2 ** 62 - 1)).bitwiseOR(F.lit(2 ** 62))
    keyed = carried(docs).withColumn("key", F.coalesce("doc_id", hashed)).withColumn("digest", F.xxhash64("text"))
    rows = near_dedup.duplicate_groups(keyed.select(F.col("key").alias("doc_id"), "text"))
    texts = staged(rows.groupBy(F.col("doc_id").alias("key"), "digest").agg(F.first("component").alias("component"), F.count("*").alias("n")))
    place = F.struct("key", "digest")
    kept = texts.where("component is not null").groupBy("component").agg(F.min(place).alias("place")).select("place.*")
    gone = texts.where("component is not null").select("key", "digest").join(kept, ["key", "digest"], "left_anti")
    several = texts.where("n > 1").select("key", "digest").join(gone, ["key", "digest"], "left_anti")
    gone, several = staged(gone), staged(several)
    single = keyed.join(broadcast_if_small(gone.union(several)), ["key", "digest"], "left_anti")
    repeated = keyed.join(broadcast_if_small(several), ["key", "digest"], "left_semi").dropDuplicates(["key", "digest"])
    return restored(single.unionByName(repeated), docs.columns)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of personal data in its place."""
    found = pii.find_pii(carried(docs))
    return restored(found.withColumn("text", pii.masked(F.col("text"), F.col("pii"))), docs.columns)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every piece of every document in a sequence of 2048 tokens."""
    bound_arrow_batches(spark)
    return packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", repeated_lines),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
