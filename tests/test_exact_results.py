"""Tests that compare every exact-result job with its reference SQL on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from bookloom.plans import (
    accounts,
    accounts_sql,
    baselines,
    baselines_sql,
    exports,
    exports_sql,
    loads,
    loads_sql,
    renewals,
    renewals_sql,
    reports,
    reports_sql,
    sales,
    sales_sql,
    spreadsheets,
    spreadsheets_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql

EXPECTED_SQL = {
    spreadsheets.map_sheet_columns: spreadsheets_sql.MAPPED_ROWS,
    spreadsheets.transform_sheet_rows: spreadsheets_sql.TYPED_ROWS,
    spreadsheets.stage_booking_batches: spreadsheets_sql.STAGED_BATCH_COUNTS,
    spreadsheets.audit_sheet_headings: spreadsheets_sql.HEADING_USAGE,
    spreadsheets.audit_unreadable_values: spreadsheets_sql.UNPARSEABLE_VALUES,
    loads.load_staged_bookings: loads_sql.BOOKINGS_AFTER_LOAD,
    loads.resume_interrupted_load: loads_sql.BATCH_LOG,
    loads.validate_staged_bookings: loads_sql.ROW_ERRORS,
    loads.dedupe_staged_bookings: loads_sql.LATEST_VALID_ROWS,
    loads.explode_addon_lists: loads_sql.PARSED_ADDONS,
    loads.resolve_customers: loads_sql.RESOLVED_CUSTOMERS,
    loads.extend_catalogs: loads_sql.EXTENDED_CATALOGS,
    loads.upsert_booking_addons: loads_sql.ADDONS_AFTER_LOAD,
    loads.booking_change_history: loads_sql.BOOKING_VERSIONS,
    loads.suggest_catalog_spellings: loads_sql.SPELLING_SUGGESTIONS,
    exports.export_merged_bookings: exports_sql.MERGED_BOOKINGS,
    exports.publish_bookings_by_month: exports_sql.MONTHLY_CONTROL_TOTALS,
    exports.read_merged_extract: exports_sql.PARSED_LINES,
    exports.build_popularity_artifacts: exports_sql.POPULARITY_ARTIFACTS,
    exports.build_ratings_file: exports_sql.EXTRACT_RATINGS,
    exports.prepare_renewal_table: exports_sql.RENEWAL_TABLE,
    sales.month_package_popularity: sales_sql.PACKAGE_POPULARITY,
    sales.month_addon_popularity: sales_sql.ADDON_POPULARITY,
    sales.month_package_addon_cooccurrence: sales_sql.COOCCURRENCE,
    sales.user_monthly_summary: sales_sql.USER_SUMMARY,
    sales.top_packages_by_month: sales_sql.TOP_PACKAGES,
    sales.top_addons_by_package: sales_sql.TOP_ADDONS,
    sales.seasonal_package_popularity: sales_sql.SEASONALITY,
    sales.backtest_monthly_popularity: sales_sql.POPULARITY_BACKTEST,
    sales.frequent_addon_sets: sales_sql.FREQUENT_ADDON_SETS,
    sales.refresh_changed_months: sales_sql.REFRESHED_POPULARITY,
    reports.package_overview: reports_sql.PACKAGE_OVERVIEW,
    reports.addon_overview: reports_sql.ADDON_OVERVIEW,
    reports.dashboard_kpis: reports_sql.KPIS,
    reports.dashboard_daily_trends: reports_sql.DAILY_TRENDS,
    reports.period_sales_report: reports_sql.PERIOD_SALES,
    reports.cohort_retention: reports_sql.COHORT_RETENTION,
    reports.time_to_rebook: reports_sql.TIME_TO_REBOOK,
    reports.audit_table_integrity: reports_sql.INTEGRITY_RULES,
    reports.reconcile_booking_totals: reports_sql.TOTAL_DIFFERENCES,
    accounts.customer_overview: accounts_sql.CUSTOMER_OVERVIEW,
    accounts.search_customers: accounts_sql.SEARCH_PAGE,
    accounts.customer_latest_package: accounts_sql.LATEST_PACKAGES,
    accounts.booking_history: accounts_sql.BOOKING_HISTORY,
    accounts.package_transitions: accounts_sql.PACKAGE_TRANSITIONS,
    accounts.normalize_customer_contacts: accounts_sql.NORMALIZED_CONTACTS,
    accounts.link_customer_accounts: accounts_sql.ACCOUNT_GROUPS,
    accounts.merge_customer_accounts: accounts_sql.MERGED_ACCOUNTS,
    baselines.ratings_diagnostics: baselines_sql.DIAGNOSTICS,
    baselines.fit_rating_biases: baselines_sql.BIAS_TERMS,
    baselines.refine_rating_biases: baselines_sql.REFINED_BIASES,
    baselines.score_rating_pairs: baselines_sql.SCORED_PAIRS,
    baselines.recommend_top_packages: baselines_sql.BASELINE_RECOMMENDATIONS,
    baselines.recommend_with_fallback: baselines_sql.RECOMMENDATIONS_WITH_FALLBACK,
    baselines.recommend_bundles: baselines_sql.BUNDLES,
    baselines.similar_packages: baselines_sql.SIMILAR_PACKAGES,
    baselines.recommend_by_similar_packages: baselines_sql.ITEM_KNN_RECOMMENDATIONS,
    baselines.popularity_ranking_metrics: baselines_sql.POPULARITY_METRICS,
    baselines.compare_recommenders: baselines_sql.RECOMMENDER_COMPARISON,
    renewals.renewal_features: renewals_sql.FEATURES,
    renewals.renewal_labels: renewals_sql.LABELS,
    renewals.renewal_monthly_snapshots: renewals_sql.MONTHLY_SNAPSHOTS,
    renewals.renewal_rate_by_segment: renewals_sql.RATE_BY_SEGMENT,
    renewals.renewal_threshold_metrics: renewals_sql.THRESHOLD_METRICS,
    renewals.renewal_auc: renewals_sql.BASELINE_AUC,
    renewals.renewal_feature_drift: renewals_sql.FEATURE_DRIFT,
    streams.stream_booking_upserts: streams_sql.LATEST_VERSIONS,
    streams.stream_package_popularity: streams_sql.PACKAGE_SALES,
    streams.stream_addon_cooccurrence: streams_sql.PAIRINGS,
    streams.stream_customer_lapses: streams_sql.ACTIVITY_PERIODS,
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Yield a future per selected test case. Cases run concurrently since scheduling overhead dominates small jobs."""

    def compare(job, data_dir):
        assert_matches_sql(job(spark, data_dir), EXPECTED_SQL[job], data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["tables"]): pool.submit(
            compare, case["job"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", EXPECTED_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()
