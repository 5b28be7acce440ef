"""The seat model: every relation of the pipeline, composed lazily from raw tables.

Staged tables feed intermediate relations (seats, activity, contracts,
spend), which feed the marts. Each attribute is built once per model, so a
run that needs several outputs shares one logical subplan for each relation.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame

from seatlens.operators import activity, metrics, spend, staging
from seatlens.settings import Settings
from seatlens.sources.raw import RawTables


class SeatModel:
    """All relations of one run.

    With ``work_dir`` (a folder in shared storage), the relations that
    several marts read (per-seat activity, app metrics, cohort benchmarks,
    the overview and the spend trend) are written there once as Parquet and
    read back: later stages then scan a short table instead of re-deriving it,
    plans stay small, and a lost executor re-runs only the current stage.
    """

    SHARED = ("seats", "app_metrics", "cohort_benchmarks", "app_overview", "spend_vs_usage")
    MARTS = (
        "mart_app_overview", "mart_user_reclaim_candidates", "mart_spend_vs_usage",
        "mart_recommendations", "mart_benchmarks",
    )

    def __init__(self, raw: RawTables | None, settings: Settings | None = None, work_dir: str | None = None):
        self.raw = raw
        self.settings = settings or Settings()
        self.work_dir = work_dir

    def _shared(self, name: str, df: DataFrame) -> DataFrame:
        if self.work_dir is None:
            return df
        path = os.path.join(self.work_dir, name)
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path)

    _STAGED_ATTRS = {
        "stg_orgs": "orgs", "stg_users": "users", "stg_groups": "groups", "stg_apps": "apps",
        "stg_assignments": "assignments", "stg_logins": "logins", "stg_usage": "usage",
        "stg_contracts": "contracts", "stg_invoices": "invoices",
    }
    _INTERMEDIATE_ATTRS = {
        "int_app_assignments": "seat_assignments", "int_user_app_activity": "user_app_activity",
        "int_app_monthly_activity": "app_monthly_activity", "int_app_contracts_latest": "latest_contracts",
        "int_app_spend_monthly": "monthly_spend", "int_app_spend_12m": "trailing_spend",
        "int_app_metrics": "app_metrics",
    }

    @classmethod
    def from_staged(
        cls, staged: dict[str, DataFrame], settings: Settings | None = None,
        intermediates: dict[str, DataFrame] | None = None,
    ) -> "SeatModel":
        """A model over already staged (and optionally intermediate) tables, e.g. written ones."""
        model = cls(None, settings)
        for name, attr in cls._STAGED_ATTRS.items():
            model.__dict__[attr] = staged[name]
        written = intermediates or {}
        for name, df in written.items():
            model.__dict__[cls._INTERMEDIATE_ATTRS[name]] = df
        if {"int_app_assignments", "int_user_app_activity"} <= written.keys():
            model.__dict__["seats"] = activity.seats_beside_activity(model.seat_assignments, model.user_app_activity)
        return model

    # staging -------------------------------------------------------------
    @cached_property
    def orgs(self) -> DataFrame:
        return staging.stage_orgs(self.raw.orgs)

    @cached_property
    def users(self) -> DataFrame:
        return staging.stage_users(self.raw.dir_users)

    @cached_property
    def groups(self) -> DataFrame:
        return staging.stage_groups(self.raw.dir_groups)

    @cached_property
    def apps(self) -> DataFrame:
        return staging.stage_apps(self.raw.dir_apps)

    @cached_property
    def assignments(self) -> DataFrame:
        return staging.stage_assignments(self.raw.app_assignments)

    @cached_property
    def logins(self) -> DataFrame:
        return staging.stage_logins(self.raw.login_events)

    @cached_property
    def usage(self) -> DataFrame:
        return staging.stage_usage(self.raw.usage_events)

    @cached_property
    def contracts(self) -> DataFrame:
        return staging.stage_contracts(self.raw.saas_contracts)

    @cached_property
    def invoices(self) -> DataFrame:
        return staging.stage_invoices(self.raw.saas_invoices)

    def staged(self) -> dict[str, DataFrame]:
        return {
            "stg_orgs": self.orgs, "stg_users": self.users, "stg_groups": self.groups,
            "stg_apps": self.apps, "stg_assignments": self.assignments, "stg_logins": self.logins,
            "stg_usage": self.usage, "stg_contracts": self.contracts, "stg_invoices": self.invoices,
        }

    # intermediate ----------------------------------------------------------
    @cached_property
    def seat_assignments(self) -> DataFrame:
        return activity.seat_assignments(self.assignments)

    @cached_property
    def seat_activity(self) -> DataFrame:
        """Per (org, app, user): seat flag, grant times, last event time."""
        return activity.seat_activity(self.assignments, self.logins, self.usage)

    @cached_property
    def seats(self) -> DataFrame:
        """Seats with is_active and inactivity_days as of the run."""
        return self._shared("seats", activity.seats_with_activity(self.seat_activity, self.settings))

    @cached_property
    def user_months(self) -> DataFrame:
        """Activity per (org, app, user, month), from which both totals below follow."""
        return activity.user_months(self.logins, self.usage)

    @cached_property
    def user_app_activity(self) -> DataFrame:
        return activity.activity_of_users(self.user_months, self.users, self.settings)

    @cached_property
    def app_monthly_activity(self) -> DataFrame:
        return activity.activity_of_months(self.user_months)

    @cached_property
    def seat_counts(self) -> DataFrame:
        """assigned_seats per app, from the grants alone."""
        return activity.seat_counts(self.seat_assignments)

    @cached_property
    def monthly_trend(self) -> DataFrame:
        """Spend beside activity per app and month; reads each event log once."""
        return metrics.monthly_trend(self.monthly_spend, self.app_monthly_activity)

    @cached_property
    def named_trend(self) -> DataFrame:
        """The monthly trend with the names that reports and recommendations show."""
        return self.monthly_trend.join(self.apps.select("org_id", "app_id", "app_name", "category"), ["org_id", "app_id"], "left").join(
            self.orgs.select("org_id", "org_name"), "org_id", "left"
        )

    @cached_property
    def latest_contracts(self) -> DataFrame:
        return spend.latest_contracts(self.contracts)

    @cached_property
    def monthly_spend(self) -> DataFrame:
        return spend.monthly_spend(self.invoices)

    @cached_property
    def trailing_spend(self) -> DataFrame:
        # Filtered on invoice_date, so the scan skips invoices before the window.
        return spend.trailing_spend(self.invoices, self.settings)

    @cached_property
    def app_metrics(self) -> DataFrame:
        return self._shared("app_metrics", metrics.app_metrics(self.seats, self.latest_contracts, self.trailing_spend))

    # marts -----------------------------------------------------------------
    @cached_property
    def cohort_benchmarks(self) -> DataFrame:
        return self._shared("cohort_benchmarks", metrics.cohort_benchmarks(self.app_metrics, self.orgs))

    @cached_property
    def app_overview(self) -> DataFrame:
        return self._shared(
            "app_overview", metrics.app_overview(self.app_metrics, self.apps, self.orgs, self.cohort_benchmarks)
        )

    @cached_property
    def reclaim_candidates(self) -> DataFrame:
        return metrics.reclaim_candidates(self.seats, self.users, self.apps, self.latest_contracts, self.settings)

    @cached_property
    def spend_vs_usage(self) -> DataFrame:
        return self._shared("spend_vs_usage", metrics.spend_vs_usage(
            self.monthly_trend, self.seat_counts, self.apps, self.orgs, self.cohort_benchmarks,
        ))

    @cached_property
    def recommendations(self) -> DataFrame:
        return recommendations.recommendations(
            self.reclaim_candidates, self.app_overview, self.spend_vs_usage, self.settings
        )

    def intermediates(self) -> dict[str, DataFrame]:
        return {
            "int_app_assignments": self.seat_assignments,
            "int_user_app_activity": self.user_app_activity,
            "int_app_monthly_activity": self.app_monthly_activity,
            "int_app_contracts_latest": self.latest_contracts,
            "int_app_spend_monthly": self.monthly_spend,
            "int_app_spend_12m": self.trailing_spend,
            "int_app_metrics": self.app_metrics,
        }

    def marts(self) -> dict[str, DataFrame]:
        return {
            "mart_app_overview": self.app_overview,
            "mart_user_reclaim_candidates": self.reclaim_candidates,
            "mart_spend_vs_usage": self.spend_vs_usage,
            "mart_recommendations": self.recommendations,
            "mart_benchmarks": self.cohort_benchmarks,
        }

    def publish_views(self) -> list[str]:
        """Register every staged, intermediate and mart relation as a temporary view.

        Nothing is computed; ``spark.sql("select * from mart_app_overview")``
        then plans the relation like any other query.
        """
        names = []
        for relations in (self.staged(), self.intermediates(), self.marts()):
            for name, df in relations.items():
                df.createOrReplaceTempView(name)
                names.append(name)
        return names
