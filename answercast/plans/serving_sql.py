"""DuckDB SQL equivalents of the serving jobs, using default settings."""

from answercast.columns import USER_FEATURES
from answercast.plans.feed_sql import ALIGNED_LABELS
from answercast.plans.history_sql import ITEM_INPUTS
from answercast.plans.items_sql import ITEM_FEATURE_TABLE
from answercast.plans.scoring_sql import (
    PREDICTIONS,
    STAGED_PROBABILITIES,
    USER_FEATURES_FROM_STATE,
)
from answercast.plans.state_sql import LOG_STATE, STATE_AFTER_FEEDBACK

LAST_TWO_GROUPS = f"""
SELECT row_id, group_num, user_id, label, if(group_num = max(group_num) OVER (), p, NULL) AS probability,
       coalesce(answered, 0) AS answered, coalesce(correct, 0) AS correct,
       coalesce(correct_baseline, 0) AS correct_baseline
FROM scoring_events
LEFT JOIN (SELECT row_id, answered_correctly AS label FROM ({ALIGNED_LABELS})) USING (row_id)
LEFT JOIN (SELECT row_id, answered_correctly AS p FROM ({PREDICTIONS})) USING (row_id)
LEFT JOIN ({STATE_AFTER_FEEDBACK}) USING (user_id)
WHERE group_num IN (SELECT DISTINCT group_num FROM scoring_events ORDER BY group_num DESC LIMIT 2)
"""

_USER_QUESTION_CROSS_JOIN = f"""
WITH last_answers AS (
    SELECT user_id, timestamp_ms, prior_question_elapsed_time, prior_question_had_explanation
    FROM interactions WHERE content_type_id = 0
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY timestamp_ms DESC, row_id DESC) = 1
), users AS (
    SELECT user_id, {USER_FEATURES_FROM_STATE} FROM (FROM last_answers JOIN ({LOG_STATE}) USING (user_id)) e
)
SELECT user_id, content_id, part_num, {ITEM_INPUTS}, {", ".join(f"users.{name}" for name in USER_FEATURES)}
FROM users, ({ITEM_FEATURE_TABLE}) items
"""

PRACTICE_PLAN = f"""
WITH met AS (
    SELECT DISTINCT user_id, content_id, true AS is_met FROM interactions WHERE content_type_id = 0
), chances AS (
    SELECT user_id, part_num, content_id, p, if(is_met, NULL, abs(p - 0.5)) AS distance,
           distance <= min(distance) OVER (PARTITION BY user_id, part_num) + 1e-12 AS is_nearest
    FROM ({STAGED_PROBABILITIES.format(cases=_USER_QUESTION_CROSS_JOIN)}) LEFT JOIN met USING (user_id, content_id)
    WHERE model = 'primary' AND is_last
)
SELECT user_id, part_num, count(*) AS question_count, avg(p) AS expected_accuracy,
       min(content_id) FILTER (is_nearest) AS next_content_id,
       arg_min(p, content_id) FILTER (is_nearest) AS next_probability
FROM chances GROUP BY user_id, part_num
"""
