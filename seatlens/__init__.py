"""seatlens: seat-utilization and SaaS-spend analytics on Spark.

The library joins a company directory (users, apps, seat grants), sign-in and
usage logs, and vendor contracts and invoices, and turns them into seat,
spend and peer-benchmark marts plus savings recommendations. Every operator
is a pure function from DataFrames to a DataFrame, so Catalyst plans a whole
report as one query.
"""

from seatlens.settings import Settings

__all__ = ["Settings"]
