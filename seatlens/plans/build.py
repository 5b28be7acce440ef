"""Whole-model builds: write staged, intermediate and mart tables, then run the checks.

Each layer is written and then read back before the next layer is built,
so every mart comes from one consistent read of the inputs, a lost executor
only recomputes the current layer, and lineage stays short. The written
tables are registered as views so every model is queryable by name.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatlens.operators import quality, recommendations, reports
from seatlens.plans.model import SeatModel
from seatlens.session import written
from seatlens.settings import Settings
from seatlens.sources.csv import ingest_directory
from seatlens.sources.raw import RawTables, from_catalog


def _write_and_reload(spark: SparkSession, df: DataFrame, path: str, name: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    reloaded = spark.read.parquet(path)
    reloaded.createOrReplaceTempView(name)
    return reloaded


def _write_all(spark: SparkSession, relations: dict[str, DataFrame], folder: str, threads: int) -> dict[str, DataFrame]:
    """Write independent relations as concurrent Spark jobs; return them re-read."""
    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        futures = {
            name: pool.submit(_write_and_reload, spark, df, os.path.join(folder, name), name)
            for name, df in relations.items()
        }
        return {name: future.result() for name, future in futures.items()}


def write_layers(
    spark: SparkSession, raw: RawTables, folder: str, settings: Settings | None = None,
    include_staged: bool = True, threads: int = 1,
) -> dict[str, DataFrame]:
    """Write staged (optional), intermediate and mart tables under folder; return them re-read.

    Each layer is built from the written layer below it, so every mart comes
    from one consistent read of the inputs and each relation is computed once.
    Relations within a layer do not read each other, so with ``threads`` > 1
    a layer's writes run as concurrent jobs (useful when single writes leave
    the cluster idle). Every relation is also registered as a view.
    """
    settings = settings or Settings()
    staged = SeatModel(raw, settings).staged()
    if include_staged:
        staged = _write_all(spark, staged, os.path.join(folder, "staging"), threads)
    else:
        for name, df in staged.items():
            df.createOrReplaceTempView(name)
    model = SeatModel.from_staged(staged, settings)
    # Two tables follow from it; so the event logs are shuffled once for both.
    model.__dict__["user_months"] = written(model.user_months, "user-months")
    intermediate_dir = os.path.join(folder, "intermediate")
    first = {name: df for name, df in model.intermediates().items() if name != "int_app_metrics"}
    intermediates = _write_all(spark, first, intermediate_dir, threads)
    # The metrics read the seat and activity tables just written, not the event logs.
    metrics = SeatModel.from_staged(staged, settings, intermediates).app_metrics
    intermediates.update(_write_all(spark, {"int_app_metrics": metrics}, intermediate_dir, 1))
    model = SeatModel.from_staged(staged, settings, intermediates)
    marts_dir = os.path.join(folder, "marts")
    first = {name: df for name, df in model.marts().items() if name != "mart_recommendations"}
    marts = _write_all(spark, first, marts_dir, threads)
    # The recommendations read the candidate, overview and trend marts just written.
    recs = recommendations.recommendations(
        marts["mart_user_reclaim_candidates"], marts["mart_app_overview"], marts["mart_spend_vs_usage"], settings
    )
    marts.update(_write_all(spark, {"mart_recommendations": recs}, marts_dir, 1))
    return {**staged, **intermediates, **marts}


def build_seat_marts(
    spark: SparkSession, raw: RawTables, warehouse_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Build every layer under ``warehouse_dir`` and return (mart, row_count) per mart.

    Layers: ``staging/<stg_*>``, ``intermediate/<int_*>``, ``marts/<mart_*>``,
    and ``checks/quality_report`` with one row per declared check. Each
    table is replaced on rebuild and registered as a view under its name.
    """
    relations = write_layers(spark, raw, warehouse_dir, settings, include_staged=True)
    checks = quality.quality_report(relations)
    _write_and_reload(spark, checks, os.path.join(warehouse_dir, "checks", "quality_report"), "quality_report")
    counts = [
        relations[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("mart"), "row_count")
        for name in SeatModel.MARTS
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def marts_from_exports(
    spark: SparkSession, folder: str, namespace: str, warehouse_dir: str,
    settings: Settings | None = None, location: str | None = None,
) -> DataFrame:
    """From a folder of CSV exports to written marts; returns each tenant's totals, read from the marts.

    The exports replace the raw tables in ``namespace`` (see ``sources.csv.ingest_directory``, which also takes
    ``location``). The intermediate tables and the five marts are built from these tables by name and replace earlier
    ones under ``warehouse_dir``. If an export can't be read, its raw table and all marts stay as they were.
    """
    ingest_directory(spark, folder, namespace, location)
    relations = write_layers(spark, from_catalog(spark, namespace), warehouse_dir, settings, include_staged=False)
    return reports.tenant_totals(*[relations[name] for name in SeatModel.MARTS[:4]])


@dataclass(frozen=True)
class Dashboard:
    """Every panel of the portfolio dashboard for one filter selection."""

    kpis: DataFrame
    top_rightsizing: DataFrame
    utilization_vs_cost: DataFrame
    utilization_histogram: DataFrame
    utilization_vs_peers: DataFrame
    report: DataFrame
    spend_trend: DataFrame


def refresh_dashboard(
    overview: DataFrame, trend: DataFrame, org_name: str | None = None, app_name: str | None = None,
    category: str | None = None, bins: int = 20,
) -> Dashboard:
    """Filter both extracts, then derive the KPIs, top ten, charts and report table.

    Filters apply to the finished overview, never to its inputs: filtering
    inputs would change the peer percentiles.
    """
    view = reports.filter_portfolio(reports.overview_extract(overview), org_name, app_name, category)
    full = reports.filter_portfolio(overview, org_name, app_name, category)
    spend_trend = reports.filter_portfolio(reports.spend_trend_extract(trend), org_name, app_name, category)
    return Dashboard(
        kpis=reports.portfolio_kpis(view),
        top_rightsizing=reports.top_rightsizing(view),
        utilization_vs_cost=reports.utilization_vs_cost(view),
        utilization_histogram=reports.utilization_histogram(view, bins),
        utilization_vs_peers=reports.utilization_vs_peers(view),
        report=reports.overview_report(full),
        spend_trend=spend_trend,
    )


def panel_rows(board: Dashboard) -> DataFrame:
    """All panels in one table: panel, and row (the panel's row as JSON text, NULLs included)."""
    parts = [
        getattr(board, panel.name).select(
            F.lit(panel.name).alias("panel"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row")
        )
        for panel in fields(board)
    ]
    return reduce(DataFrame.unionByName, parts)


def _mart_counts_sql() -> str:
    from seatlens.operators.metrics import (
        APP_OVERVIEW_SQL, COHORT_BENCHMARKS_SQL, RECLAIM_CANDIDATES_SQL, SPEND_VS_USAGE_SQL,
    )
    from seatlens.operators.recommendations import RECOMMENDATIONS_SQL

    marts = {
        "mart_app_overview": APP_OVERVIEW_SQL,
        "mart_user_reclaim_candidates": RECLAIM_CANDIDATES_SQL,
        "mart_spend_vs_usage": SPEND_VS_USAGE_SQL,
        "mart_recommendations": RECOMMENDATIONS_SQL,
        "mart_benchmarks": COHORT_BENCHMARKS_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS mart, (SELECT count(*) FROM ({sql})) AS row_count" for name, sql in marts.items()
    )


MART_ROW_COUNTS_SQL = _mart_counts_sql()
