"""From CSV exports to tables and marts: part files, large files, unknown layouts and files that can't be read."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seatlens.operators import reports
from seatlens.plans import build
from seatlens.plans.model import SeatModel
from seatlens.session import use_utc
from seatlens.sources import csv
from seatlens.sources.inference import column_types
from worked_example import SETTINGS, raw_tables


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def _sorted(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


def _mart_rows(df):
    """Rows without the noise of the order in which doubles are added up."""
    return _sorted(df.select(*[F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes]))


@pytest.fixture
def exports(spark, tmp_path):
    """The worked example as CSV: most tables as folders of part files, orgs as one file."""
    use_utc(spark)
    folder = tmp_path / "exports"
    for name, df in raw_tables(spark).items():
        csv.write_csv(df.coalesce(1), str(folder / name), rows_per_file=7)
    (part,) = (folder / "orgs").glob("*.csv")
    _write(folder / "orgs.csv", part.read_text(encoding="utf-8"))
    part.write_text("", encoding="utf-8")
    return folder


def test_marts_from_exports_equal_those_from_the_source_tables(spark, exports, tmp_path):
    assert len(list((exports / "login_events").glob("*.csv"))) > 1
    run = lambda: build.marts_from_exports(spark, str(exports), "raw_to_marts", str(tmp_path / "warehouse"), SETTINGS)
    (row,) = run().collect()
    assert row["org_id"], row["org_name"] == ("o1", "Org One")
    assert (row["apps"], row["total_spend_12m"], row["rightsizing_opportunity"]) == (6, 640.0, 105.0)
    assert (row["reclaimable_seats"], row["spend_months"]) == (10, 7 + 1)
    expected = SeatModel(raw_tables(spark), SETTINGS).marts()
    for name, mart in expected.items():
        written = spark.read.parquet(str(tmp_path / "warehouse" / "marts" / name))
        assert _mart_rows(written) == _mart_rows(mart), name
    totals = reports.tenant_totals(*[expected[name] for name in SeatModel.MARTS[:4]])
    assert _mart_rows(run()) == _mart_rows(totals)


def test_compressed_exports_are_loaded(spark, tmp_path):
    """A folder of part files and a single file, with a line break in a field."""
    rows = [(f"o{i}", f'Name "{i}",\nLtd') for i in range(20)]
    df = spark.createDataFrame(rows, "org_id string, org_name string").coalesce(1)
    csv.write_csv(df, str(tmp_path / "in" / "parts"), rows_per_file=7, compression="gzip")
    csv.write_csv(df, str(tmp_path / "one"), compression="gzip")
    (part,) = (tmp_path / "one").glob("*.csv.gz")
    (tmp_path / "in" / "single.csv.gz").write_bytes(part.read_bytes())
    counts = csv.ingest_directory(spark, str(tmp_path / "in"), "packed", str(tmp_path / "tables"))
    assert sorted(tuple(row) for row in counts.collect()) == [("parts", 20), ("single", 20)]
    for name in ("parts", "single"):
        assert sorted(tuple(row) for row in spark.table(f"packed.{name}").collect()) == sorted(rows)


def test_only_one_table_is_built_from_the_event_logs(spark, tmp_path, monkeypatch):
    """Users' and months' activity follow from a shorter table instead of shuffling all events each."""
    sources, write_all = {}, build._write_all

    def spy(session, relations, folder, threads):
        sources.update({name: df.inputFiles() for name, df in relations.items()})
        return write_all(session, relations, folder, threads)

    monkeypatch.setattr(build, "_write_all", spy)
    build.write_layers(spark, raw_tables(spark), str(tmp_path / "warehouse"), SETTINGS)
    assert sources["int_user_app_activity"] and sources["int_app_monthly_activity"]
    assert not [name for name, files in sources.items() if any("stg_logins" in file or "stg_usage" in file for file in files)]


@pytest.mark.parametrize("broken", ["org_id,org_name\no2\n", "org_id,created_at\no2,yesterday\n", ""])
def test_an_unreadable_export_leaves_its_table_and_the_marts(spark, exports, tmp_path, broken):
    """A row with a missing field, a value of the wrong type, an empty file."""
    namespace = "raw_broken"
    build.marts_from_exports(spark, str(exports), namespace, str(tmp_path / "warehouse"), SETTINGS)
    mart = lambda: spark.read.parquet(str(tmp_path / "warehouse" / "marts" / "mart_app_overview"))
    before = _sorted(mart())
    _write(exports / "orgs.csv", broken)
    _write(exports / "dir_groups.csv", "org_id,group_id,group_name,department\no1,g9,New,\n")
    for part in (exports / "dir_groups").glob("*.csv"):
        part.write_text("", encoding="utf-8")
    with pytest.raises(csv.UnreadableExports) as error:
        build.marts_from_exports(spark, str(exports), namespace, str(tmp_path / "warehouse"), SETTINGS)
    assert list(error.value.errors) == ["orgs"]
    assert [row["org_name"] for row in spark.table(f"{namespace}.orgs").collect()] == ["Org One"]
    assert [row["group_id"] for row in spark.table(f"{namespace}.dir_groups").collect()] == ["g9"]
    assert _sorted(mart()) == before
    assert [row["tableName"] for row in spark.sql(f"SHOW TABLES IN {namespace} LIKE '*__*'").collect()] == []


def test_large_files_are_split_unless_a_field_holds_a_line_break(spark, tmp_path):
    """Both kinds are read whole, and with the same values."""
    use_utc(spark)
    rows = "".join(f'{n},"say ""{n}"", twice"\n' for n in range(3000))
    _write(tmp_path / "big files" / "plain part.csv", "id,note\n" + rows)
    _write(tmp_path / "big files" / "broken lines.csv", "id,note\n" + rows + '9999,"two\nlines"\n')
    files = csv.list_files(spark, str(tmp_path / "big files"))
    assert csv.files_to_split(spark, files) == set()
    key = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(key)
    spark.conf.set(key, "20000")
    try:
        split = csv.files_to_split(spark, files)
        assert [path.rsplit("/", 1)[-1] for path in split] == ["plain part.csv"]
        df = csv.read_csv(spark, str(tmp_path / "big files"))
        assert df.rdd.getNumPartitions() > 3
        notes = df.groupBy("note").count().collect()
        assert len(notes) == 3001 and sum(row["count"] for row in notes) == 6001
        assert {row["note"] for row in notes} >= {'say "7", twice', "two\nlines"}
    finally:
        spark.conf.set(key, usual)


def test_part_files_with_another_header_are_an_error(spark, tmp_path):
    _write(tmp_path / "t" / "a.csv", "x,y\n1,2\n")
    _write(tmp_path / "t" / "b.csv", "y,x\n1,2\n")
    with pytest.raises(Exception, match="(?i)header"):
        csv.read_csv(spark, str(tmp_path / "t")).collect()


# Made-up columns: (values, type of all but the last, type of all).
COLUMNS = {
    "flag": (["true", "False", "TRUE", "yes"], "boolean", "string"),
    "flag_or_number": (["true", "1"], "boolean", "string"),
    "count": (["0", "-7", "9223372036854775808"], "bigint", "double"),
    "largest": (["9223372036854775807", "0.5"], "bigint", "string"),
    "long_id": (["12", "123456789012345678901"], "bigint", "string"),
    "zip": (["10115", "80331", "01067"], "bigint", "string"),
    "price": (["1.5", "-0.25", "2e3", "3", "1.5 "], "double", "string"),
    "huge": (["1.0", "1e999"], "double", "string"),
    "day": (["2026-02-28", "2024-02-29", "2026-02-30"], "date", "string"),
    "day_or_time": (["2026-02-28", "2026-02-28 10:00"], "date", "string"),
    "time": (["2026-02-28T23:59:59.123456Z", "2026-01-01 00:00", "2026-01-01 25:00"], "timestamp", "string"),
    "line": (["5", "5\n"], "bigint", "string"),
    "nothing": ([None, None], "string", "string"),
}


@pytest.mark.parametrize("place", [0, 500, 999])
def test_one_misfit_anywhere_changes_the_type(spark, place):
    def types(column, last):
        values = COLUMNS[column][0] if last else COLUMNS[column][0][:-1]
        rows = [(values[n % max(1, len(values) - 1)] if n != place else values[-1],) for n in range(1000)]
        return column, rows

    for last in (False, True):
        columns = dict(types(name, last) for name in COLUMNS)
        data = [tuple(columns[name][n][0] for name in COLUMNS) for n in range(1000)]
        text = spark.createDataFrame(data, ", ".join(f"{name} string" for name in COLUMNS)).repartition(5)
        found = {row["column_name"]: (row["inferred_type"], row["filled_values"]) for row in column_types(text).collect()}
        assert found == {name: (COLUMNS[name][1 + last], 0 if name == "nothing" else 1000) for name in COLUMNS}


def test_untyped_exports_become_typed_tables(spark, tmp_path):
    use_utc(spark)
    _write(tmp_path / "in" / "plans.csv", 'code,seats,price,live,since,seen\n007,5,1.5,true,2026-01-31,2026-01-31T10:00:00Z\n"a ""b""",,,,,\n')
    _write(tmp_path / "in" / "empty.csv", "a,b\n")
    for _ in range(2):  # a rerun replaces the tables
        found = csv.load_untyped_exports(spark, str(tmp_path / "in"), "untyped", str(tmp_path / "tables"))
    assert {(row["table_name"], row["column_name"]): (row["inferred_type"], row["filled_values"]) for row in found.collect()} == {
        ("empty", "a"): ("string", 0), ("empty", "b"): ("string", 0), ("plans", "code"): ("string", 2), ("plans", "seats"): ("bigint", 1),
        ("plans", "price"): ("double", 1), ("plans", "live"): ("boolean", 1), ("plans", "since"): ("date", 1), ("plans", "seen"): ("timestamp", 1),
    }
    first, second = spark.table("untyped.plans").orderBy("code").collect()
    assert tuple(first) == ("007", 5, 1.5, True, dt.date(2026, 1, 31), dt.datetime(2026, 1, 31, 10))
    assert tuple(second) == ('a "b"', None, None, None, None, None)
