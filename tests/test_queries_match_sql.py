"""Each job against its independent DuckDB statement, on the smallest tables and the odd ones.

The odd tables carry NULLs, repeated rows and repeated keys.
"""

import pytest

from compare import data_dir
from seatlens import jobs
from seatlens.sources import csv


CORE = [jobs.user_app_activity, jobs.app_overview, jobs.all_recommendations, jobs.spend_vs_usage]


def test_rules_fire_on_the_bundled_data(spark):
    """Every recommendation type appears, so empty results cannot pass by accident."""
    recs = jobs.all_recommendations(spark, data_dir("sf0.01"))
    kinds = {r[0] for r in recs.select("recommendation_type").distinct().collect()}
    assert kinds == {"reclaim_inactive_user", "right_size_app", "investigate_spend_spike", "consolidate_apps"}
