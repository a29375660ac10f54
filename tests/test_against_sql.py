"""Exploration, profiling, monitoring and trial queries against plain-SQL statements."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duckdb_rows
from leadtime.model import jobs as model_jobs
from leadtime.plans import cities, explore, features, history, kpis, monitor, profile, reviews

CASES = [
    (explore.delivery_time_histogram, explore.DELIVERY_TIME_HISTOGRAM_SQL),
    (explore.order_item_number_histogram, explore.ORDER_ITEM_NUMBER_HISTOGRAM_SQL),
    (explore.price_histogram, explore.PRICE_HISTOGRAM_SQL),
    (explore.delivery_time_histogram_by_status, explore.DELIVERY_TIME_HISTOGRAM_BY_STATUS_SQL),
    (explore.delivery_time_outlier_fences, explore.DELIVERY_TIME_OUTLIER_FENCES_SQL),
    (explore.delivery_time_box_stats, explore.DELIVERY_TIME_BOX_STATS_SQL),
    (profile.distinct_category_values, profile.DISTINCT_CATEGORY_VALUES_SQL),
    (profile.table_preview, profile.TABLE_PREVIEW_SQL),
    (profile.coordinate_outlier_counts, profile.COORDINATE_OUTLIER_COUNTS_SQL),
    (profile.timestamp_summary, profile.TIMESTAMP_SUMMARY_SQL),
    (monitor.label_drift_wasserstein, monitor.LABEL_DRIFT_WASSERSTEIN_SQL),
    (monitor.label_drift_ks, monitor.LABEL_DRIFT_KS_SQL),
    (monitor.seller_prefix_drift_js, monitor.SELLER_PREFIX_DRIFT_JS_SQL),
    (monitor.weekly_delivery_summary, monitor.WEEKLY_DELIVERY_SUMMARY_SQL),
    (model_jobs.mean_predictor_rmse, model_jobs.MEAN_PREDICTOR_RMSE_SQL),
    (model_jobs.seller_prefix_target_encoding, model_jobs.SELLER_PREFIX_TARGET_ENCODING_SQL),
    (model_jobs.best_trials, model_jobs.BEST_TRIALS_SQL),
    (model_jobs.best_trial_per_experiment, model_jobs.BEST_TRIAL_PER_EXPERIMENT_SQL),
    (kpis.seller_delivery_ranking, kpis.SELLER_DELIVERY_RANKING_SQL),
    (kpis.late_delivery_share_by_week, kpis.LATE_DELIVERY_SHARE_BY_WEEK_SQL),
    (kpis.review_score_by_delay, kpis.REVIEW_SCORE_BY_DELAY_SQL),
    (kpis.late_delivery_drivers, kpis.LATE_DELIVERY_DRIVERS_SQL),
    (cities.city_service_report, cities.CITY_SERVICE_REPORT_SQL),
    (features.build_order_features, features.ORDER_FEATURES_SQL),
    (history.build_purchase_time_features, history.PURCHASE_TIME_FEATURES_SQL),
    (history.delivery_share_by_day, history.DELIVERY_SHARE_BY_DAY_SQL),
    (reviews.find_hidden_complaints, reviews.HIDDEN_COMPLAINTS_SQL),
]


@pytest.mark.parametrize("folder_fixture", ["sf01", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder_fixture, job, sql):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(job(spark, folder), duckdb_rows(folder, sql))
