"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from datetime import date

import pytest

from bookloom.analytics.popularity import plan_package_popularity_refresh
from bookloom.operators.joins import build_key_range_filter
from bookloom.plans import accounts, baselines, renewals, reports, sales
from bookloom.sources.store import Upsert
from bookloom.sources.tables import read_table
from tests.support import create_df, get_query_plan, session_settings

EXPECTED_SHUFFLE_COUNTS = {
    sales.month_package_popularity: 2,
    sales.top_packages_by_month: 2,
    sales.month_package_addon_cooccurrence: 4,
    sales.top_addons_by_package: 4,
    sales.user_monthly_summary: 3,
    accounts.customer_overview: 2,
    accounts.customer_latest_package: 2,
    accounts.normalize_customer_contacts: 0,
    renewals.renewal_features: 3,
    renewals.renewal_labels: 1,
    renewals.renewal_threshold_metrics: 2,
}


@pytest.mark.parametrize("job", EXPECTED_SHUFFLE_COUNTS, ids=lambda job: job.__name__)
def test_jobs_stay_within_shuffle_limit_without_broadcasts_or_python_udfs(
    spark, sample_dir, job
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(job(spark, sample_dir))
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
        <= EXPECTED_SHUFFLE_COUNTS[job]
    )
    assert not re.search("Broadcast|EvalPython", plan)


@pytest.mark.parametrize(
    "job",
    [
        sales.seasonal_package_popularity,
        reports.cohort_retention,
        reports.dashboard_daily_trends,
        accounts.search_customers,
        baselines.recommend_with_fallback,
    ],
    ids=lambda job: job.__name__,
)
def test_jobs_avoid_cross_joins(spark, sample_dir, job):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", get_query_plan(job(spark, sample_dir))
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_query_plan(renewals.renewal_labels(spark, sample_dir))
    assert "LessThan(session_date,2025-12-28)" in plan
    assert "ReadSchema: struct<customer_id:bigint,session_date:date>" in plan


def test_refresh_reads_only_stale_months(spark, sample_dir):
    bookings = read_table(spark, sample_dir, "bookings")
    change = plan_package_popularity_refresh(
        bookings, create_df(spark, [], "bookings"), ["2024-12", "2025-01", "2025-06"]
    )
    [pushed_filters] = re.findall("PushedFilters: .*", get_query_plan(change.rows))
    assert re.findall(r"session_date,([\d-]+)", pushed_filters) == [
        "2024-12-01",
        "2025-02-01",
        "2025-06-01",
        "2025-07-01",
    ]


def test_key_range_filter_is_pushed_down_to_every_scan_of_upserted_table(spark, store):
    for start_id in (0, 500):
        store.publish(Upsert("t", spark.range(start_id, 1000), "id"))
    filtered_df = store.read("t").filter(
        build_key_range_filter(
            create_df(spark, [(3,), (5,), (None,), (990,)], "id bigint"), "id"
        )
    )
    assert sorted(row.id for row in filtered_df.collect()) == [3, 4, 5, 990]
    assert {
        "GreaterThanOrEqual(id,990)" in scan
        for scan in re.findall("PushedFilters: .*", get_query_plan(filtered_df))
    } == {True}


def test_report_options_push_down_date_filter_and_exclude_statuses(spark, awkward_dir):
    start_date = date(2025, 6, 30)
    report = reports.dashboard_kpis(
        spark,
        awkward_dir,
        first=start_date,
        last=date(2025, 7, 1),
        without=" Completed,no show",
    )
    assert f"GreaterThanOrEqual(session_date,{start_date})" in get_query_plan(report)
    assert report.filter("level = 'all'").first().n_bookings == 2
