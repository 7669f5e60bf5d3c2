"""Archived posts leave the raw table whole, once, and are never loaded again."""

import pytest

from postmood import schemas
from postmood.operators import loads
from postmood.plans import archive
from postmood.sources.tables import Tables, table_path

CUT_DAY, RUN = "2025-02-01", "2025-06-01 00:00:00"


def rows(df):
    return sorted(map(str, df.collect()))


def parts(spark, root):
    return rows(archive.archived_posts(spark, root)), rows(loads.read_target(spark, archive.live_path(spark, root), schemas.RAW_TABLE))


def test_stopped_and_repeated_runs_end_in_the_same_parts(spark, data_root, tmp_path, monkeypatch):
    folder, root = f"{data_root}/sf0.001", str(tmp_path / "history")
    t = Tables(spark, folder)
    run = lambda day: archive.archive_finished(spark, table_path(folder, "raw_posts"), t.analytics_posts, root, day)

    def stop(*_):
        raise KeyboardInterrupt

    assert archive.archived_posts(spark, root).count() == 0
    for day in ("2024-12-01", CUT_DAY):
        before = parts(spark, root) if loads.all_versions(spark, f"{root}/parts") else None
        with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
            m.setattr(loads, "replace_stage", stop)
            run(day)
        assert before is None or parts(spark, root) == before
        run(day)
    old, live = parts(spark, root)
    assert old and live and sorted(old + live) == rows(t.raw_posts)
    path = archive.live_path(spark, root)
    run(CUT_DAY)
    assert archive.live_path(spark, root) == path and parts(spark, root) == (old, live)
