"""Cleaning of raw tables: rejection passes down the references, and clean rows stay as they are."""

import datetime as dt

import pytest

from compare import data_dir
from seatlens.operators import cleaning, quality
from seatlens.session import use_utc
from seatlens.settings import Settings
from seatlens.sources.raw import RAW_SCHEMAS, RAW_TABLES, RawTables, load_raw_tables

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def rows_for(table, *given):
    """Rows with the named columns set and all others NULL."""
    return [tuple(row.get(name) for name in RAW_SCHEMAS[table].names) for row in given]


def test_rejection_passes_down(spark, tmp_path):
    """Made-up exports: an unknown status, an unknown tenant, and what hangs on them."""
    use_utc(spark)
    seat = lambda n, user, app="a1": {"org_id": "o1", "assignment_id": n, "user_id": user, "app_id": app, "assigned_at": T0}
    login = {"org_id": "o1", "login_id": "l1", "user_id": "u1", "app_id": "a1", "login_ts": T0}
    given = {
        "orgs": [{"org_id": "o1"}, {"org_id": "o1", "org_name": "later copy"}],
        "dir_users": [
            {"org_id": "o1", "user_id": "u1", "status": "active"}, {"org_id": "o1", "user_id": "u2", "status": "locked"},
            {"org_id": "o9", "user_id": "u3", "status": "active"}, {"org_id": "o9", "user_id": "u4", "status": "ACTIVE"},
            {"user_id": "u5"},
        ],
        "dir_apps": [{"org_id": "o1", "app_id": "a1"}],
        "app_assignments": [seat("s1", "u1"), seat("s2", "u2"), seat("s3", "u3"), seat("s4", "u5"), seat("s5", "u1", "a9"), seat(None, "u1"), seat(None, "u1")],
        "login_events": [login] * 3 + [login | {"user_id": "u2"}] * 2,
        "saas_contracts": [{"org_id": "o1", "contract_id": "c1", "app_id": "a1"}, {"org_id": "o1", "contract_id": "c2", "app_id": "a9"}],
        "saas_invoices": [{"org_id": "o1", "invoice_id": "i1", "contract_id": "c1"}, {"org_id": "o1", "invoice_id": "i2", "contract_id": "c2", "app_id": "a1"}],
    }
    raw = RawTables(**{name: spark.createDataFrame(rows_for(name, *given.get(name, [])), RAW_SCHEMAS[name]) for name in RAW_TABLES})
    counts = {row[0]: tuple(row)[1:] for row in cleaning.clean_raw_tables(raw, str(tmp_path)).collect()}
    assert counts == {
        "orgs": (2, 1, 1, 0), "dir_users": (5, 2, 0, 3), "dir_groups": (0, 0, 0, 0), "dir_apps": (1, 1, 0, 0),
        "app_assignments": (7, 4, 0, 3), "login_events": (5, 1, 2, 2), "usage_events": (0, 0, 0, 0),
        "saas_contracts": (2, 1, 0, 1), "saas_invoices": (2, 1, 0, 1),
    }
    failed = {row["user_id"]: row["failed_checks"] for row in cleaning.rejected_rows(spark, str(tmp_path), "dir_users").collect()}
    assert failed == {
        "u2": ["accepted_values (status)"], "u3": ["relationship (org_id)"],
        "u4": ["accepted_values (status)", "relationship (org_id)"],
    }


@pytest.fixture(scope="module")
def cleaned(spark, tmp_path_factory):
    use_utc(spark)
    folder = str(tmp_path_factory.mktemp("cleaned"))
    counts = cleaning.clean_raw_tables(load_raw_tables(spark, data_dir("odd")), folder).collect()
    return cleaning.accepted_tables(spark, folder), counts


def test_counts_match_a_row_by_row_split(spark, cleaned):
    """The same split with plain Python sets."""
    raw, accepted, expected = load_raw_tables(spark, data_dir("odd")), {}, []
    for name in RAW_TABLES:
        rows, seen, kept, rejected, repeated = raw[name].collect(), set(), [], 0, 0
        references = [(column, accepted[parent]) for table, column, parent, _ in quality.RAW_RELATIONSHIPS if table == name]
        for row in rows:
            bad_status = name == "dir_users" and row["status"] not in (None, *Settings().account_states)
            key = row[quality.RAW_IDS[name]]
            if bad_status or any(row[column] is not None and row[column] not in keys for column, keys in references):
                rejected += 1
            elif key is not None and key in seen:
                repeated += 1
            else:
                seen.add(key)
                kept.append(row)
        accepted[name] = seen
        expected.append((name, len(rows), len(kept), repeated, rejected))
    assert [tuple(row) for row in cleaned[1]] == expected
    assert all(any(row[place] for row in expected) for place in (3, 4))


def test_accepted_rows_pass_the_checks_and_stay(spark, cleaned, tmp_path):
    tables, counts = cleaned
    by_name = dict(tables.items())
    assert quality.raw_relationship_report(by_name).isEmpty()
    assert quality.raw_unique_report(by_name).isEmpty()
    assert quality.account_status_report(tables.dir_users, Settings()).isEmpty()
    again = cleaning.clean_raw_tables(tables, str(tmp_path)).collect()
    assert [tuple(row) for row in again] == [(row[0], row[2], row[2], 0, 0) for row in counts]
    raw = load_raw_tables(spark, data_dir("odd"))
    for name, table in tables.items():
        assert table.schema.names == raw[name].schema.names
        assert table.exceptAll(raw[name]).isEmpty(), name
