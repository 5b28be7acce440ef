"""CSV sinks and sources: round trips keep every row, odd text included."""

import datetime as dt
import os

import pytest

from seatlens.session import use_utc
from seatlens.sources.csv import export_tables_csv, ingest_directory, read_csv, read_raw_csv
from seatlens.sources.raw import RAW_SCHEMAS

UTC = dt.timezone.utc

# Made-up sign-ins with text that needs quoting, a NULL, a repeat and non-ASCII letters.
LOGINS = [
    ("org_1", "l1", "u1", "a1", dt.datetime(2026, 3, 1, 8, 30, 0, 123456, tzinfo=UTC), "macOS", "10.0.0.1"),
    ("org_1", "l2", "u2", "a1", dt.datetime(2026, 3, 2, 9, 0, tzinfo=UTC), 'Win, "10"', None),
    ("org_1", "l3", "u3", "a1", dt.datetime(2026, 3, 3, 23, 59, 59, tzinfo=UTC), "line\nbreak", "  padded "),
    ("org_1", "l3", "u3", "a1", dt.datetime(2026, 3, 3, 23, 59, 59, tzinfo=UTC), "line\nbreak", "  padded "),
    ("org_2", "l4", "ü4", "a2", dt.datetime(2025, 1, 1, tzinfo=UTC), None, "192.0.2.7"),
]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_export_and_read_back_gives_same_rows(spark, tmp_path):
    use_utc(spark)
    logins = spark.createDataFrame(LOGINS, RAW_SCHEMAS["login_events"])
    out = export_tables_csv(spark, {"login_events": logins}, str(tmp_path))
    assert [tuple(r) for r in out.collect()] == [("login_events", 5)]
    back = read_raw_csv(spark, os.path.join(str(tmp_path), "login_events"), "login_events")
    assert _rows(back) == _rows(logins)
    again = export_tables_csv(spark, {"login_events": logins.limit(2)}, str(tmp_path))
    assert again.first()["rows_written"] == 2


def test_columns_bind_by_header_name(spark, tmp_path):
    use_utc(spark)
    path = tmp_path / "logins.csv"
    path.write_text(
        "ip_address,login_ts,device,app_id,user_id,login_id,org_id\n"
        '10.0.0.9,2026-03-01T08:30:00.000001Z,"say ""hi""",a1,u1,l9,org_1\n'
        ",2026-03-02T00:00:00Z,,a1,u2,l10,org_1\n",
        encoding="utf-8",
    )
    rows = {r["login_id"]: r for r in read_raw_csv(spark, str(path), "login_events").collect()}
    assert rows["l9"]["device"] == 'say "hi"'
    assert rows["l9"]["login_ts"] == dt.datetime(2026, 3, 1, 8, 30, 0, 1)
    assert rows["l10"]["ip_address"] is None and rows["l10"]["device"] is None


def test_rows_are_counted_while_tables_are_written(spark, tmp_path, monkeypatch):
    (tmp_path / "empty.csv").write_text("a,b\n")
    (tmp_path / "things.csv").write_text("a,b\n1,x\n2,\n2,\n")
    (tmp_path / "dir_groups.csv").write_text("org_id,group_id\no1,g1\n,\n")

    def read_again(*_):
        raise AssertionError("a loaded table is read again")

    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "table", read_again)
        counts = ingest_directory(spark, str(tmp_path), "raw_counted", str(tmp_path / "tables"))
    assert {tuple(row) for row in counts.collect()} == {("empty", 0), ("things", 3), ("dir_groups", 2)}
    assert spark.table("raw_counted.things").count() == 3


def test_ingest_directory_loads_each_file_and_reruns_the_same(spark, tmp_path):
    use_utc(spark)
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "orgs.csv").write_text(
        "org_id,org_name,industry,employee_count,employee_band,region,created_at\n"
        'o1,"Acme, Inc.",Retail,120,100-249,Europe,2020-01-01T00:00:00Z\n'
        "o1,Acme,Retail,12.0,1-99,Europe,2020-01-01T00:00:00Z\n",
        encoding="utf-8",
    )
    (folder / "notes.csv").write_text("a,b\n1,True\n", encoding="utf-8")
    (folder / "readme.txt").write_text("not a table", encoding="utf-8")
    location = str(tmp_path / "tables")
    first = sorted(tuple(r) for r in ingest_directory(spark, str(folder), "raw_test", location).collect())
    second = sorted(tuple(r) for r in ingest_directory(spark, str(folder), "raw_test", location).collect())
    assert first == second == [("notes", 1), ("orgs", 2)]
    counts = [r["employee_count"] for r in spark.table("raw_test.orgs").collect()]
    assert sorted(counts) == [12, 120]


def test_missing_or_empty_folder_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest_directory(spark, str(tmp_path / "absent"))
    empty = tmp_path / "empty"
    empty.mkdir()
    (empty / "x.txt").write_text("x", encoding="utf-8")
    with pytest.raises(FileNotFoundError):
        ingest_directory(spark, str(empty))


def test_read_csv_without_schema_keeps_text(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text("x,y\n1,\n", encoding="utf-8")
    (row,) = read_csv(spark, str(path)).collect()
    assert row["x"] == "1" and row["y"] is None
