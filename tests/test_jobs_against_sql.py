"""Tests that every job with an exact result matches its reference SQL query."""

import pytest

from answercast.plans import (
    evaluation,
    evaluation_sql,
    feed,
    feed_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    items,
    items_sql,
    profiles,
    profiles_sql,
    serving,
    serving_sql,
    users,
    users_sql,
)
from tests.compare import assert_same_rows, run_sql

REFERENCE_SQL_BY_JOB = {
    items.item_accuracy: items_sql.ITEM_ACCURACY,
    items.part_accuracy: items_sql.PART_ACCURACY,
    items.tag_accuracy: items_sql.TAG_ACCURACY,
    items.item_tag_accuracy: items_sql.ITEM_TAG_ACCURACY,
    items.item_features: items_sql.ITEM_FEATURE_TABLE,
    items.enrich_with_items: items_sql.ENRICHED_ANSWERS,
    items.refresh_item_features: items_sql.REFRESHED_ITEM_FEATURES,
    items.unknown_items: items_sql.UNKNOWN_ITEMS,
    items.leave_user_out_accuracy: items_sql.LEAVE_USER_OUT_ACCURACY,
    items.prior_strength_sweep: items_sql.PRIOR_STRENGTH_SWEEP,
    history.training_features: history_sql.TRAINING_FEATURES,
    history.accuracy_history: history_sql.ACCURACY_HISTORY,
    history.prior_question_history: history_sql.PRIOR_QUESTION_HISTORY,
    history.score_history: history_sql.SCORE_HISTORY,
    history.usage_frequency: history_sql.USAGE_FREQUENCY,
    history.bundle_safe_accuracy: history_sql.BUNDLE_SAFE_ACCURACY,
    users.user_counts: users_sql.USER_COUNTS,
    users.user_tag_accuracy: users_sql.USER_TAG_ACCURACY,
    users.approx_power_users: users_sql.POWER_USERS,
    users.last_answers_per_user: users_sql.LAST_ANSWERS_PER_USER,
    users.sample_first_users: users_sql.FIRST_USERS,
    ingest.ingest_log_files: ingest_sql.VALID_LINES,
    ingest.log_file_audit: ingest_sql.LOG_FILE_AUDIT,
    ingest.merge_log_uploads: ingest_sql.MERGED_LOG,
    ingest.log_order_audit: ingest_sql.LOG_ORDER_AUDIT,
    feed.align_delayed_labels: feed_sql.ALIGNED_LABELS,
    feed.feed_group_audit: feed_sql.FEED_GROUP_AUDIT,
    feed.returning_and_new_users: feed_sql.RETURNING_AND_NEW_USERS,
    feed.append_feedback_to_log: feed_sql.ANSWERS_WITH_FEEDBACK,
    feed.build_replay_feed: feed_sql.REPLAY_FEED,
    serving.score_next_group: serving_sql.LAST_TWO_GROUPS,
    serving.plan_next_practice: serving_sql.PRACTICE_PLAN,
    evaluation.eval_curve: evaluation_sql.EVAL_CURVE,
    evaluation.early_stopping_round: evaluation_sql.EARLY_STOPPING,
    evaluation.saved_model_importance: evaluation_sql.SAVED_MODEL_IMPORTANCE,
    evaluation.backtest_predictors: evaluation_sql.BACKTEST_PREDICTORS,
    evaluation.backtest_by_segment: evaluation_sql.BACKTEST_BY_SEGMENT,
    evaluation.calibration_table: evaluation_sql.CALIBRATION_TABLE,
    profiles.feature_drift: profiles_sql.FEATURE_DRIFT,
    profiles.training_scoring_skew: profiles_sql.TRAINING_SCORING_SKEW,
    profiles.recent_window_sweep: profiles_sql.RECENT_WINDOW_SWEEP,
}

# Together, these jobs cover every input table.
SHARED_TABLE_JOBS = [
    history.training_features,
    ingest.merge_log_uploads,
    evaluation.eval_curve,
    feed.build_replay_feed,
]

# Together, these jobs cover every operator with special handling for hot keys.
SPLIT_KEY_JOBS = [
    history.training_features,
    history.bundle_safe_accuracy,
    ingest.log_order_audit,
    feed.build_replay_feed,
    serving.score_next_group,
    serving.plan_next_practice,
    users.user_tag_accuracy,
    profiles.recent_window_sweep,
]


def name_of(job):
    return job.__name__


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=name_of)
def test_job_matches_sql_on_edge_cases(spark, odd_data, job):
    assert_same_rows(job(spark, odd_data), run_sql(REFERENCE_SQL_BY_JOB[job], odd_data))


@pytest.mark.parametrize("job", SHARED_TABLE_JOBS, ids=name_of)
def test_job_matches_sql_on_shared_tables(spark, small_data, job):
    assert_same_rows(
        job(spark, small_data), run_sql(REFERENCE_SQL_BY_JOB[job], small_data)
    )


@pytest.mark.parametrize("job", SPLIT_KEY_JOBS, ids=name_of)
@pytest.mark.usefixtures("as_if_large")
def test_job_matches_sql_with_hot_key_splitting(spark, odd_data, job):
    assert_same_rows(job(spark, odd_data), run_sql(REFERENCE_SQL_BY_JOB[job], odd_data))
