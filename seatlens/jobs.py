"""Batch entry points: each job reads the raw exports in a folder and returns one result.

Every job takes ``(spark, data_dir)`` plus optional Settings, binds the nine
raw Parquet exports found in ``data_dir`` (``<table>.parquet`` each) and
returns a lazy DataFrame; the caller decides whether to show, write or
collect it. Jobs that write files put them under the session's shared
checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from seatlens.operators import activity, cleaning, enrich, metrics, quality, recommendations, reports, savings, spend, staging
from seatlens.plans.model import SeatModel
from seatlens.session import fresh_folder, use_utc
from seatlens.settings import Settings, month_before
from seatlens.sources.csv import export_tables_csv as _export_tables_csv
from seatlens.sources.raw import known_before, load_raw_tables, read_table


def model_for(
    spark: SparkSession, data_dir: str, settings: Settings | None = None, materialize: bool = False
) -> SeatModel:
    """The model over the exports in data_dir.

    ``materialize`` writes the relations several outputs share to a fresh
    folder under the work root first (for jobs that read them more than once).
    """
    use_utc(spark)
    work_dir = fresh_folder(spark, "model") if materialize else None
    return SeatModel(load_raw_tables(spark, data_dir), settings, work_dir)


# --- staging ------------------------------------------------------------------

def stage_orgs(spark, data_dir, settings=None):
    """Tenants with fixed column types."""
    return model_for(spark, data_dir, settings).orgs


def stage_users(spark, data_dir, settings=None):
    """Directory accounts with fixed types (is_admin boolean)."""
    return model_for(spark, data_dir, settings).users


def stage_groups(spark, data_dir, settings=None):
    """Directory groups."""
    return model_for(spark, data_dir, settings).groups


def stage_apps(spark, data_dir, settings=None):
    """App instances with is_core / is_core_app flags and list text last."""
    return model_for(spark, data_dir, settings).apps


def stage_assignments(spark, data_dir, settings=None):
    """Seat grants, every row kept."""
    return model_for(spark, data_dir, settings).assignments


def stage_logins(spark, data_dir, settings=None):
    """Sign-in log with login_at; every row kept."""
    return model_for(spark, data_dir, settings).logins


def stage_usage(spark, data_dir, settings=None):
    """Usage log with activity_at; every row kept."""
    return model_for(spark, data_dir, settings).usage


def stage_contracts(spark, data_dir, settings=None):
    """Contract versions with dates, integer terms and a double price."""
    return model_for(spark, data_dir, settings).contracts


def stage_invoices(spark, data_dir, settings=None):
    """Vendor invoices with a date, integer seats and a double amount."""
    return model_for(spark, data_dir, settings).invoices


# --- seats and activity --------------------------------------------------------

def seat_assignments(spark, data_dir, settings=None):
    """One seat per (org, app, user) with first and last grant times."""
    return model_for(spark, data_dir, settings).seat_assignments


def user_app_activity(spark, data_dir, settings=None):
    """Per (org, app, user) with any event: last activity, counts, status as of the run."""
    return model_for(spark, data_dir, settings).user_app_activity


def app_monthly_activity(spark, data_dir, settings=None):
    """Per app and month: distinct active users, sign-ins, usage events and minutes."""
    return model_for(spark, data_dir, settings).app_monthly_activity


def daily_active_users(spark, data_dir, settings=None):
    """Per app and UTC day: distinct active users and distinct events."""
    m = model_for(spark, data_dir, settings)
    return activity.daily_active_users(m.logins, m.usage)


def monthly_active_users_approx(spark, data_dir, settings=None):
    """Per app and month: sketch estimate of distinct active users."""
    m = model_for(spark, data_dir, settings)
    return activity.monthly_active_users_approx(m.logins, m.usage)


def unassigned_app_activity(spark, data_dir, settings=None):
    """Activity on apps the user holds no seat for."""
    m = model_for(spark, data_dir, settings)
    return activity.unassigned_app_activity(m.user_app_activity, m.seat_assignments)


def utilization_monthly_history(spark, data_dir, settings=None):
    """Seat utilization at the start of each of the last six months."""
    m = model_for(spark, data_dir, settings)
    return activity.utilization_monthly_history(m.assignments, m.logins, m.usage, m.settings)


# --- spend ---------------------------------------------------------------------

def monthly_spend(spark, data_dir, settings=None):
    """Per app and invoice month: summed amount and seats, greatest currency."""
    return model_for(spark, data_dir, settings).monthly_spend


def trailing_spend(spark, data_dir, settings=None):
    """Spend over the trailing twelve-month window ending at the as-of month."""
    m = model_for(spark, data_dir, settings)
    return spend.trailing_spend(m.invoices, m.settings)


def latest_contracts(spark, data_dir, settings=None):
    """The current contract version of each app."""
    return model_for(spark, data_dir, settings).latest_contracts


def spend_month_over_month(spark, data_dir, settings=None):
    """Each app-month's spend against the calendar month before."""
    return spend.spend_month_over_month(model_for(spark, data_dir, settings).monthly_spend)


def invoice_price_mismatch(spark, data_dir, settings=None):
    """Invoices whose amount differs from seats x contract price, or with no known contract."""
    m = model_for(spark, data_dir, settings)
    return spend.invoice_price_mismatch(m.invoices, m.contracts)


def billing_schedule(spark, data_dir, settings=None):
    """Twelve monthly invoices per current contract, billing at least the commitment."""
    m = model_for(spark, data_dir, settings)
    return spend.billing_schedule(m.contracts, m.seat_assignments, m.settings)


# --- metrics and marts ----------------------------------------------------------

def app_metrics(spark, data_dir, settings=None):
    """Per app with seats: seat counts, utilization, price, trailing spend, cost per active seat."""
    return model_for(spark, data_dir, settings).app_metrics


def cohort_benchmarks(spark, data_dir, settings=None):
    """Exact utilization and cost quartiles per peer cohort."""
    return model_for(spark, data_dir, settings).cohort_benchmarks


def cohort_benchmarks_approx(spark, data_dir, settings=None):
    """Cohort quartiles from bounded-memory sketches (rank error at most 0.01)."""
    m = model_for(spark, data_dir, settings)
    return metrics.cohort_benchmarks_approx(m.app_metrics, m.orgs)


def app_overview(spark, data_dir, settings=None):
    """The app overview mart: metrics, names, cohort quartiles, over-licensed flag, opportunity."""
    return model_for(spark, data_dir, settings).app_overview


def reclaim_candidates(spark, data_dir, settings=None):
    """Seats with no activity in the window, with the user, app and one seat's price."""
    return model_for(spark, data_dir, settings).reclaim_candidates


def spend_vs_usage(spark, data_dir, settings=None):
    """The monthly spend-versus-usage trend per invoiced app."""
    return model_for(spark, data_dir, settings).spend_vs_usage


def cohort_rank_of_app(spark, data_dir, settings=None):
    """Percentile rank of each app's utilization within its cohort."""
    return metrics.cohort_rank_of_app(model_for(spark, data_dir, settings).app_overview)


# --- recommendations ---------------------------------------------------------------

def latest_month_snapshot(spark, data_dir, settings=None):
    """Each app's spend-trend row for its latest invoiced month."""
    trend = model_for(spark, data_dir, settings).monthly_trend
    return recommendations.latest_month_snapshot(trend).select("org_id", "app_id", "month", "total_amount", "active_users")


def prior_months_baseline(spark, data_dir, settings=None):
    """Mean spend and active users over the three months before each app's latest month."""
    m = model_for(spark, data_dir, settings)
    return recommendations.prior_months_baseline(m.monthly_trend, m.settings.baseline_months)


def recommend_reclaim(spark, data_dir, settings=None):
    """A reclaim recommendation per idle seat."""
    return recommendations.recommend_reclaim(model_for(spark, data_dir, settings).reclaim_candidates)


def recommend_right_size(spark, data_dir, settings=None):
    """Right-size recommendations for over-licensed apps with a positive opportunity."""
    return recommendations.recommend_right_size(model_for(spark, data_dir, settings).app_overview)


def recommend_spend_spike(spark, data_dir, settings=None):
    """Spend-spike recommendations: latest month above 1.25x baseline with flat usage."""
    m = model_for(spark, data_dir, settings)
    return recommendations.recommend_spend_spike(m.named_trend, m.settings)


def recommend_consolidation(spark, data_dir, settings=None):
    """Consolidation recommendations per org and category with two or more over-licensed apps."""
    return recommendations.recommend_consolidation(model_for(spark, data_dir, settings).app_overview)


def all_recommendations(spark, data_dir, settings=None):
    """The recommendations mart: every rule's rows with a creation stamp."""
    return model_for(spark, data_dir, settings, materialize=True).recommendations


# --- reports ---------------------------------------------------------------------

def overview_extract(spark, data_dir, settings=None):
    """The nineteen overview columns the dashboard reads."""
    return reports.overview_extract(model_for(spark, data_dir, settings).app_overview)


def spend_trend_extract(spark, data_dir, settings=None):
    """Month, names, spend and active users of the spend trend."""
    return reports.spend_trend_extract(model_for(spark, data_dir, settings).named_trend)


def overview_report(spark, data_dir, settings=None):
    """Readable overview: utilization as a percentage, money as whole dollars."""
    return reports.overview_report(model_for(spark, data_dir, settings).app_overview)


def utilization_vs_peers(spark, data_dir, settings=None):
    """Chart data: utilization beside the cohort p25, sized by spend."""
    return reports.utilization_vs_peers(model_for(spark, data_dir, settings).app_overview)


def utilization_vs_cost(spark, data_dir, settings=None):
    """Chart data: utilization against cost per active seat and spend."""
    return reports.utilization_vs_cost(model_for(spark, data_dir, settings).app_overview)


def filter_portfolio_crm(spark, data_dir, settings=None):
    """The overview filtered to category CRM (org and app name unset)."""
    return reports.filter_portfolio(model_for(spark, data_dir, settings).app_overview, category="CRM")


def portfolio_kpis(spark, data_dir, settings=None):
    """Total spend, mean utilization, inactive seats and total opportunity."""
    return reports.portfolio_kpis(model_for(spark, data_dir, settings).app_overview)


def utilization_histogram(spark, data_dir, settings=None):
    """Apps per utilization band of width 0.05."""
    m = model_for(spark, data_dir, settings)
    return reports.utilization_histogram(m.app_overview, m.settings.histogram_bins)


def filter_options(spark, data_dir, settings=None):
    """Distinct org names, app names and categories to filter by."""
    return reports.filter_options(model_for(spark, data_dir, settings).app_overview)


def top_rightsizing(spark, data_dir, settings=None):
    """The ten largest right-sizing opportunities with display text."""
    return reports.top_rightsizing(model_for(spark, data_dir, settings).app_overview)


def preview_users(spark, data_dir, settings=None):
    """The first twenty directory accounts by user_id."""
    return reports.preview_rows(model_for(spark, data_dir, settings).users, "user_id")


def org_peer_comparison(spark, data_dir, settings=None):
    """Per tenant: mean and seat-weighted utilization against the cohort median."""
    return reports.org_peer_comparison(model_for(spark, data_dir, settings).app_overview)


def paid_apps_without_seats(spark, data_dir, settings=None):
    """Apps invoiced in the trailing window with no seat granted."""
    m = model_for(spark, data_dir, settings)
    return reports.paid_apps_without_seats(m.trailing_spend, m.monthly_spend, m.assignments, m.apps)


def commitment_overage(spark, data_dir, settings=None):
    """Apps committed to more seats than are active, with the monthly cost of the gap."""
    return reports.commitment_overage(model_for(spark, data_dir, settings).app_metrics)


def reclaim_savings_by_org(spark, data_dir, settings=None):
    """Per tenant: reclaimable and never-used seats and the monthly saving."""
    return reports.reclaim_savings_by_org(model_for(spark, data_dir, settings).reclaim_candidates)


def savings_by_recommendation_type(spark, data_dir, settings=None):
    """Per tenant and rule type: count and summed saving."""
    return reports.savings_by_recommendation_type(
        model_for(spark, data_dir, settings, materialize=True).recommendations
    )


def idle_seats_by_department(spark, data_dir, settings=None):
    """Per tenant and department: idle seats, idle users and their monthly cost."""
    return reports.idle_seats_by_department(model_for(spark, data_dir, settings).reclaim_candidates)


def deprovisioned_user_seats(spark, data_dir, settings=None):
    """Seats still held by deprovisioned accounts, with the seat price."""
    m = model_for(spark, data_dir, settings)
    return reports.deprovisioned_user_seats(m.seats, m.users, m.latest_contracts)


def renewal_watchlist(spark, data_dir, settings=None):
    """Current contracts ending within 90 days, with seat use and idle cost."""
    m = model_for(spark, data_dir, settings)
    return reports.renewal_watchlist(m.latest_contracts, m.app_metrics, m.settings)


def vendor_spend_summary(spark, data_dir, settings=None):
    """Across tenants: trailing spend, seats and utilization per vendor and currency."""
    m = model_for(spark, data_dir, settings)
    return reports.vendor_spend_summary(m.app_metrics, m.apps)


def category_spend_summary(spark, data_dir, settings=None):
    """Per tenant and category: apps, spend, seats, utilization and idle cost."""
    return reports.category_spend_summary(model_for(spark, data_dir, settings).app_overview)


def billed_vs_assigned_seats(spark, data_dir, settings=None):
    """Per invoiced app-month: seats billed against seats granted by then."""
    m = model_for(spark, data_dir, settings)
    return reports.billed_vs_assigned_seats(m.monthly_spend, m.seat_assignments)


def seat_reclaim_trend(spark, data_dir, settings=None):
    """Per tenant and month start: reclaimable seats and their monthly cost."""
    m = model_for(spark, data_dir, settings)
    history = activity.utilization_monthly_history(m.assignments, m.logins, m.usage, m.settings)
    return savings.seat_reclaim_trend(history, m.latest_contracts)


def license_downgrade_candidates(spark, data_dir, settings=None):
    """Seats for which a cheaper plan would do, with the monthly saving."""
    m = model_for(spark, data_dir, settings)
    plans = read_table(spark, data_dir, "app_plans")
    return savings.license_downgrade_candidates(m.seat_assignments, m.usage, m.latest_contracts, plans, m.settings)


def departed_seat_cost(spark, data_dir, settings=None):
    """Per tenant and month of departure: seats that departed users still hold, and their cost."""
    m = model_for(spark, data_dir, settings)
    changes = read_table(spark, data_dir, "dir_status_changes")
    return savings.departed_seat_cost(m.seat_assignments, m.users, changes, m.latest_contracts, m.settings)


def vendor_spend_in_usd(spark, data_dir, settings=None):
    """Per tenant and vendor: trailing spend in US dollars and its share."""
    m = model_for(spark, data_dir, settings)
    return savings.vendor_spend_in_usd(m.invoices, m.apps, read_table(spark, data_dir, "fx_rates"), m.settings)


def price_vs_peers(spark, data_dir, settings=None):
    """Each contracted seat price against the median of all tenants for the same product."""
    return savings.price_vs_peers(model_for(spark, data_dir, settings).latest_contracts)


def overlapping_apps(spark, data_dir, settings=None):
    """Pairs of same-category apps whose seats are held by the same people."""
    m = model_for(spark, data_dir, settings)
    return savings.overlapping_apps(m.seats, m.apps, m.latest_contracts)


def recommendation_changes(spark, data_dir, settings=None, since: dt.datetime | None = None):
    """Recommendations that are new, resolved or still open since an earlier instant (default: a month before as_of).

    Each state is computed from what was known at its instant.
    """
    use_utc(spark)
    now = settings or Settings()
    earlier = replace(now, as_of=since or month_before(now.as_of))
    states = [
        SeatModel(known_before(load_raw_tables(spark, data_dir), state.as_of_utc), state, fresh_folder(spark, "model")).recommendations
        for state in (earlier, now)
    ]
    return recommendations.recommendation_changes(*states)


# --- enrichment ---------------------------------------------------------------------

def department_groups(spark, data_dir, settings=None):
    """One directory group per org and standard department."""
    return enrich.department_groups(model_for(spark, data_dir, settings).orgs)


def derive_user_emails(spark, data_dir, settings=None):
    """Derived address per user and whether the stored one equals it."""
    m = model_for(spark, data_dir, settings)
    return enrich.derive_user_emails(m.users, m.orgs)


def assign_size_band(spark, data_dir, settings=None):
    """Employee band derived from headcount against the stored band."""
    return enrich.assign_size_band(model_for(spark, data_dir, settings).orgs)


def contract_terms(spark, data_dir, settings=None):
    """Draft terms starting on the as-of date."""
    m = model_for(spark, data_dir, settings)
    return enrich.contract_terms(m.assignments, m.apps, m.orgs, m.settings.as_of_date)


# --- data quality ----------------------------------------------------------------------

def _raw(spark, data_dir):
    """The nine raw exports by name, as stored."""
    use_utc(spark)
    return dict(load_raw_tables(spark, data_dir).items())


def check_not_null(spark, data_dir, settings=None):
    """NULL counts of the declared raw key, reference and time columns."""
    return quality.raw_not_null_report(_raw(spark, data_dir))


def check_unique(spark, data_dir, settings=None):
    """Every repeated id value of each raw table."""
    return quality.raw_unique_report(_raw(spark, data_dir))


def check_relationship(spark, data_dir, settings=None):
    """Child key values without a parent row, per declared relationship."""
    return quality.raw_relationship_report(_raw(spark, data_dir))


def check_accepted_values(spark, data_dir, settings=None):
    """Accounts whose status is not an accepted state."""
    m = model_for(spark, data_dir, settings)
    return quality.account_status_report(m.users, m.settings)


def check_unique_combination(spark, data_dir, settings=None):
    """Seats granted more than once to the same user on the same app."""
    return quality.repeated_seat_grants(model_for(spark, data_dir, settings).assignments)


def check_expression(spark, data_dir, settings=None):
    """Spend-trend rows whose monthly utilization is outside [0, 1]."""
    m = model_for(spark, data_dir, settings)
    return quality.monthly_utilization_out_of_range(metrics.monthly_utilization(m.monthly_trend, m.seat_counts))


def clean_raw_tables(spark, data_dir, settings=None, out_dir: str | None = None):
    """Write the raw rows that pass all reference, status and id checks, and those rejected; row counts per table."""
    use_utc(spark)
    return cleaning.clean_raw_tables(load_raw_tables(spark, data_dir), out_dir or fresh_folder(spark, "cleaned"), settings)


def profile_raw_tables(spark, data_dir, settings=None):
    """Per raw column: row count, NULL count and exact distinct count."""
    return quality.profile_tables(_raw(spark, data_dir))


def raw_table_summary(spark, data_dir, settings=None):
    """Per raw table: rows, distinct and NULL ids, first and last time of its freshness column."""
    return quality.raw_table_summary(_raw(spark, data_dir))


def source_freshness(spark, data_dir, settings=None):
    """Age of each source's newest value against its warn and error limits."""
    return quality.source_freshness(_raw(spark, data_dir), settings or Settings())


def quality_report(spark, data_dir, settings=None):
    """All declared checks over staged, intermediate and mart relations.

    Intermediate and mart relations are written once under the work root,
    so each is computed once however many checks read it.
    """
    from seatlens.plans.build import write_layers

    use_utc(spark)
    folder = fresh_folder(spark, "checked-model")
    relations = write_layers(spark, load_raw_tables(spark, data_dir), folder, settings, include_staged=False)
    return quality.quality_report(relations)


# --- files ----------------------------------------------------------------------------

def export_tables_csv(spark, data_dir, settings=None, out_dir: str | None = None):
    """Write the nine raw tables as CSV folders (under the work folder unless given)."""
    target = out_dir or fresh_folder(spark, "csv-export")
    return _export_tables_csv(spark, dict(load_raw_tables(spark, data_dir).items()), target)


# --- whole-model builds and the dashboard --------------------------------------------

def build_seat_marts(spark, data_dir, settings=None, warehouse_dir: str | None = None):
    """Write staged, intermediate and mart tables plus check results; (mart, row_count) per mart."""
    from seatlens.plans.build import build_seat_marts as build

    use_utc(spark)
    target = warehouse_dir or fresh_folder(spark, "warehouse")
    return build(spark, load_raw_tables(spark, data_dir), target, settings)


def refresh_dashboard(
    spark, data_dir, settings=None, org_name: str | None = None, app_name: str | None = None,
    category: str | None = None,
):
    """Every dashboard panel for a filter selection, as rows of (panel, row); row is JSON text.

    The overview and spend trend marts are written first, and all panels read them.
    """
    from seatlens.plans import build

    m = model_for(spark, data_dir, settings, materialize=True)
    board = build.refresh_dashboard(m.app_overview, m.spend_vs_usage, org_name, app_name, category, m.settings.histogram_bins)
    return build.panel_rows(board)


def crm_dashboard(spark, data_dir, settings=None):
    """The dashboard for apps of category CRM."""
    return refresh_dashboard(spark, data_dir, settings, category="CRM")
