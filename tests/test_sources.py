"""Sources: hand-made text tables, listing unions, CSV and landed files."""

from collections import Counter

from postmood import schemas
from postmood.operators import loads
from postmood.sources import files
from postmood.sources.tables import Tables, texts_table


def test_union_listings_keeps_repeats(spark, sf001):
    lst = Tables(spark, sf001).listings
    u = files.union_listings(lst, lst.select(*reversed(lst.columns)))
    assert u.count() == 2 * lst.count()


def test_csv_round_trip_of_awkward_texts(spark, tmp_path):
    # Texts made up for the test: quotes, commas, line breaks, padding, NULL vs empty.
    rows = ['a "quoted", text', "line one\nline two", "  padded  ", "", None, "\\", "\\N", "\\\\N", "\\N.", "N", "ünïcödé 文字 😀", "\r\nx"]
    df = texts_table(spark, rows)
    path = str(tmp_path / "texts")
    files.write_text_csv(df, path)
    back = files.read_text_csv(spark, path)
    assert Counter(r["text"] for r in back.collect()) == Counter(rows)


def test_landed_listings_round_trip(spark, sf001, tmp_path):
    lst = Tables(spark, sf001).listings
    landing = str(tmp_path / "landing")
    files.land_listings(lst, landing)
    back = files.read_landed_listings(spark, landing)
    assert back.schema == schemas.LISTING
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in lst.collect())


def test_broken_lines_are_set_aside_whole(spark, sf001, tmp_path):
    # Made-up damage: cut off, no JSON at all, a wrong type, and two records in one line.
    broken = ['{"batch_id":7,"listing_pos":3,"title":"half', "\\x00 ?? é", '{"id":"a","score":"many"}', '[1,', '{"id":"b"']
    good = ['{"id":"c","title":"","selftext":"two\\nlines \\u00e9 \\"q\\"","batch_id":1}', '{}', '{"id":"d","unknown":[1]}']
    landing, stage = tmp_path / "landing", str(tmp_path / "stage")
    landing.mkdir()
    (landing / "one.json").write_text("\n".join(v for pair in zip(broken, good + good) for v in pair), encoding="utf-8")
    lines = files.load_listing_lines(spark, str(landing), stage)
    rows = lines.collect()
    assert sorted(r.raw_line for r in rows if r.raw_line is not None) == sorted(broken)
    assert all(value is None for r in rows if r.raw_line is not None for value in r[1:])
    kept = files.intact_listings(lines)
    assert kept.columns == schemas.LISTING_COLUMNS
    assert sorted(str((r.id, r.title, r.selftext)) for r in kept.collect()) == sorted(str(v) for v in [
        ("c", "", 'two\nlines é "q"'), (None, None, None), ("d", None, None), ("c", "", 'two\nlines é "q"'), (None, None, None)])
    assert sorted(r.raw_line for r in loads.read_stage(spark, f"{stage}/broken_lines").collect()) == sorted(broken)
