"""A hand-built portfolio small enough to work out every metric by hand.

One org o1, users u1-u5 (u4 deprovisioned), apps a1-a6 named after their
ids (a1 and a2 share the category Design). u1-u4 hold every app, u1 was
granted a1 twice, u5 holds nothing. The run is as of 2024-01-31 12:00 UTC
with 60 active days, so the activity cutoff is 2023-12-02 12:00:00 and the
spend window starts on 2023-02-01. All values are made up for the test.
"""

import datetime as dt

from seatlens.settings import Settings
from seatlens.sources.raw import RAW_SCHEMAS, RawTables

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 1, 31, 12, tzinfo=UTC)
SETTINGS = Settings(as_of=AS_OF)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


DEFAULT_LOGIN = "2024-01-10 09:00:00"
USERS = ["u1", "u2", "u3", "u4", "u5"]
APPS = ["a1", "a2", "a3", "a4", "a5", "a6"]
CATEGORY = {"a1": "Design", "a2": "Design", "a3": "C3", "a4": "C4", "a5": "C5", "a6": "C6"}


def raw_tables(spark) -> RawTables:
    created = ts("2020-01-01 00:00:00")
    orgs = [("o1", "Org One", "Software", 150, "100-249", "Europe", created)]
    users = [
        ("o1", u, f"First{u}", f"Last{u}", f"{u}@orgone.com", "Engineering", "Engineer",
         "deprovisioned" if u == "u4" else "active", False, created, None)
        for u in USERS
    ]
    groups = [("o1", "o1_group_engineering", "Engineering Team", "Engineering")]
    apps = [
        ("o1", a, a, a, CATEGORY[a], "Vendor", created, 10.0, "[]", False, False) for a in APPS
    ]
    assignments = []
    n = 0
    for u in ["u1", "u2", "u3", "u4"]:
        for a in APPS:
            n += 1
            assignments.append(("o1", f"as{n}", u, a, ts("2023-01-01 00:00:00"), "system"))
    assignments.append(("o1", "as_again", "u1", "a1", ts("2023-06-01 00:00:00"), "system"))

    logins = []

    def login(user, app, when=DEFAULT_LOGIN):
        logins.append(("o1", f"l{len(logins)}", user, app, ts(when), "macOS", "10.0.0.1"))

    login("u1", "a1", "2023-12-02 11:59:59")
    login("u1", "a2", "2023-12-02 12:00:00")
    login("u1", "a3")
    for u in ["u1", "u2", "u3"]:
        login(u, "a4")
    for u in ["u1", "u2", "u3", "u4"]:
        login(u, "a5")
    for u in USERS:
        login(u, "a6")
    usage = [("o1", "g1", "u2", "a3", ts(DEFAULT_LOGIN), "edit", 30)]

    contracts = [
        ("o1", "c_a1_old", "a1", "a1", d("2022-01-01"), d("2022-12-31"), 12, 8.0, 4, "monthly", "USD"),
        ("o1", "c_a1_new", "a1", "a1", d("2023-01-01"), d("2023-12-31"), 12, 10.0, 4, "monthly", "USD"),
        ("o1", "c_a2", "a2", "a2", d("2023-01-01"), d("2023-12-31"), 12, 20.0, 4, "monthly", "USD"),
        ("o1", "c_a4", "a4", "a4", d("2023-01-01"), d("2023-12-31"), 12, 5.0, 4, "monthly", "USD"),
        ("o1", "c_a5", "a5", "a5", d("2023-01-01"), d("2023-12-31"), 12, 5.0, 4, "monthly", "USD"),
        ("o1", "c_a6", "a6", "a6", d("2023-01-01"), d("2023-12-31"), 12, 5.0, 4, "monthly", "USD"),
    ]
    invoices = []

    def invoice(app, contract, day, amount):
        invoices.append(("o1", f"i{len(invoices)}", contract, app, d(day), 4, float(amount), "USD"))

    invoice("a1", "c_a1_new", "2023-01-01", 999)
    invoice("a1", "c_a1_new", "2023-08-01", 100)
    invoice("a1", "c_a1_new", "2023-10-01", 100)
    invoice("a1", "c_a1_new", "2023-11-01", 200)
    invoice("a2", "c_a2", "2023-10-01", 80)
    invoice("a2", "c_a2", "2023-11-01", 100)
    invoice("a6", "c_a6", "2023-12-01", 20)
    invoice("a6", "c_a6", "2024-01-01", 20)
    invoice("a6", "c_a6", "2024-01-15", 20)

    frames = {
        "orgs": orgs, "dir_users": users, "dir_groups": groups, "dir_apps": apps,
        "app_assignments": assignments, "login_events": logins, "usage_events": usage,
        "saas_contracts": contracts, "saas_invoices": invoices,
    }
    return RawTables(**{k: spark.createDataFrame(v, RAW_SCHEMAS[k]) for k, v in frames.items()})
