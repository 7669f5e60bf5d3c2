"""The pipeline's stages on small tables, and the whole run."""

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline

WORDS = "river stone walks under green light often seven paper hills cloud bread north field small".split()


def prose(seed, n=40):
    rng = np.random.default_rng(seed)
    return "\n".join(" ".join(rng.choice(WORDS, 8)) + f" {rng.integers(1e9)}." for _ in range(n // 8))


# Columns with the names that the operators use themselves.
CLASHING = {"kept": "mine", "n_words": "a", "n_lines": "7", "_lines": "b", "_key": "c", "key": "d", "digest": "e", "pii": "f", "own": "g",
            "component": "h", "n_dropped": "i", "base_failed": "j", "a.b": "k", "doc": "l"}


def table(spark, rows):
    names = ", ".join(f"`{name}` string" for name in CLASHING)
    return spark.createDataFrame([(i, *CLASHING.values(), text) for i, text in rows], f"doc_id long, {names}, text string")


@pytest.fixture
def folder(spark, tmp_path):
    docs = table(spark, [(i, prose(i)) for i in range(20)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(5)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_every_stage_keeps_the_tables_own_columns(spark, folder):
    rows = [(1, prose(1)), (2, prose(2)), (None, prose(3))]
    docs = table(spark, rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.schema == docs.schema, name
        assert sorted(map(str, map(tuple, out.collect()))) == sorted(map(str, map(tuple, docs.collect()))), name
        assert stage(spark, docs.where("false"), folder).count() == 0


def test_documents_reach_python_in_small_batches(spark, folder):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    long = spark.range(4000).selectExpr("id", "repeat('word ', 1000) AS text").coalesce(1)

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], names=["size"])

    for stage in (corpus_pipeline.quality_rules, corpus_pipeline.repeated_lines, corpus_pipeline.near_duplicates, corpus_pipeline.best_fit_packing):
        spark.conf.unset(name)
        stage(spark, table(spark, []), folder)
        assert max(r["size"] for r in long.mapInArrow(sizes, "size long").collect()) < 5_000_000

    spark.conf.set(name, "1m")  # a session's own size stays
    corpus_pipeline.best_fit_packing(spark, table(spark, []), folder)
    assert spark.conf.get(name) == "1m"
    spark.conf.unset(name)


def test_one_document_of_each_group_stays(spark, folder):
    copy = prose(5) + " more"
    rows = [(1, prose(4)), (3, prose(5)), (5, copy), (5, prose(6)), (5, prose(6)), (6, prose(6)), (7, ""), (7, ""), (8, None), (9, None)]
    out = corpus_pipeline.near_duplicates(spark, table(spark, rows), folder).collect()
    assert sorted((r.doc_id, r.text or "") for r in out) == sorted([(1, prose(4)), (3, prose(5)), (5, prose(6)), (7, ""), (8, ""), (9, "")])


def test_the_whole_run(spark, tmp_path):
    address = "\nWrite to someone@mail.example.org today."  # invented
    rows = [(i, prose(i)) for i in range(30)] + [(40, prose(3)), (41, "too short"), (42, prose(50) + "\n" + prose(7).split("\n")[0]), (43, prose(51) + address), (44, None)]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {*range(30), 42, 43}
    assert max(r.offset + r.length for r in packed) <= 2048

    empty = tmp_path / "empty"
    table(spark, []).write.parquet(f"{empty}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{empty}/labels.parquet")
    assert corpus_pipeline.run(spark, str(empty)).count() == 0
