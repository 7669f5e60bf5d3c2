"""First-write-wins loads: repeats add nothing, failures are repaired."""

import pytest
from pyspark.sql import functions as F
from postmood.operators import loads
from postmood.sources.tables import Tables

RUN = "2025-06-01 00:00:00"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def small(spark, data_root):
    return Tables(spark, f"{data_root}/sf0.001")


def test_replace_table_publishes_whole_versions(spark, tmp_path):
    root = str(tmp_path / "tables")
    one = spark.range(3).withColumnRenamed("id", "x")
    two = spark.range(5).withColumnRenamed("id", "x")
    loads.replace_table(one, root, "t")
    assert spark.read.parquet(loads.current_version(spark, root, "t")).count() == 3
    loads.replace_table(two, root, "t")
    assert spark.read.parquet(loads.current_version(spark, root, "t")).count() == 5


def test_stage_versions_are_published_not_replaced(spark, tmp_path):
    stage = str(tmp_path / "stage")
    loads.replace_stage(spark.range(2), stage)
    loads.replace_stage(spark.range(7), stage)
    assert loads.read_stage(spark, stage).count() == 7
    assert spark.read.parquet(f"{stage}/v=1").count() == 2
