"""DuckDB SQL equivalents of the user state jobs, using the default settings."""

from answercast.operators.state import LIST_COLUMNS, STATE_COLUMNS
from answercast.plans.feed_sql import FEED_QUESTIONS
from answercast.plans.items_sql import ANSWERS_WITH_ACCURACY, FEED_ANSWERS_WITH_ACCURACY

# Aggregates answers into the state columns. `{all}` is an optional window clause for each total;
# `{recent}` sets the ordering or window for each `list(` call and must include its closing parenthesis.
STATE_AGGREGATES_TEMPLATE = """
count(*) {all} AS answered,
coalesce(sum(answered_correctly) {all}, 0)::BIGINT AS correct,
coalesce(list(answered_correctly {recent}, [])[-15:] AS recent_history_answered_correctly,
coalesce(sum(question_accuracy) {all}, 0) AS correct_baseline,
coalesce(list(question_accuracy {recent}, [])[-15:] AS recent_history_question_accuracy,
coalesce(sum(prior_question_elapsed_time) {all}, 0) AS cum_prior_question_elapsed_time,
coalesce(list(coalesce(prior_question_elapsed_time, 0) {recent}, [])[-15:]
    AS recent_history_prior_question_elapsed_time,
coalesce(sum(prior_question_had_explanation) {all}, 0) AS cum_prior_question_had_explanation,
coalesce(list(coalesce(prior_question_had_explanation, 0) {recent}, [])[-15:]
    AS recent_history_prior_question_had_explanation
"""

_MERGED_STATE_EXPRS = ", ".join(
    (
        f"(coalesce(earlier.{name}, []) || coalesce(later.{name}, []))[-15:] AS {name}"
        if name in LIST_COLUMNS
        else f"coalesce(earlier.{name}, 0) + coalesce(later.{name}, 0) AS {name}"
    )
    for name in STATE_COLUMNS
)
_STATE_WITH_DEFAULTS_EXPRS = ", ".join(
    f"coalesce({name}, {[] if name in LIST_COLUMNS else 0}) AS {name}"
    for name in STATE_COLUMNS
)

SAVED_STATE = """
SELECT user_id, answered, correct,
       recent_history_answered_correctly::INT[] AS recent_history_answered_correctly,
       correct_baseline,
       replace(recent_history_question_accuracy, 'nan', 'NULL')::DOUBLE[] AS recent_history_question_accuracy,
       cum_prior_question_elapsed_time,
       recent_history_prior_question_elapsed_time::DOUBLE[] AS recent_history_prior_question_elapsed_time,
       cum_prior_question_had_explanation,
       recent_history_prior_question_had_explanation::DOUBLE[] AS recent_history_prior_question_had_explanation
FROM user_summaries
"""

LOG_STATE = f"""
SELECT user_id, {STATE_AGGREGATES_TEMPLATE.format(all="", recent="ORDER BY timestamp_ms, row_id)")}
FROM ({ANSWERS_WITH_ACCURACY}) GROUP BY user_id
"""

GROUP_USER_UPDATES = f"""
SELECT group_num, user_id, {STATE_AGGREGATES_TEMPLATE.format(all="", recent="ORDER BY row_id)")}
FROM ({FEED_ANSWERS_WITH_ACCURACY}) GROUP BY group_num, user_id
"""

MERGED_STATE = f"SELECT user_id, {_MERGED_STATE_EXPRS} FROM ({SAVED_STATE}) earlier FULL JOIN ({LOG_STATE}) later USING (user_id)"

STATE_AFTER_FEEDBACK = f"""
WITH later AS (
    SELECT user_id, {STATE_AGGREGATES_TEMPLATE.format(all="", recent="ORDER BY group_num, row_id)")}
    FROM ({FEED_ANSWERS_WITH_ACCURACY}) GROUP BY user_id
)
SELECT user_id, {_MERGED_STATE_EXPRS} FROM ({SAVED_STATE}) earlier FULL JOIN later USING (user_id)
"""

ATTACHED_STATE = f"""
SELECT row_id, group_num, user_id, {_STATE_WITH_DEFAULTS_EXPRS} FROM ({FEED_QUESTIONS}) LEFT JOIN ({SAVED_STATE}) USING (user_id)
"""

STATE_AS_OF_GROUP = f"""
WITH later AS (
    SELECT user_id, group_num, {STATE_AGGREGATES_TEMPLATE.format(all="OVER so_far", recent=") OVER (so_far ROWS 14 PRECEDING)")}
    FROM ({FEED_ANSWERS_WITH_ACCURACY})
    WINDOW so_far AS (PARTITION BY user_id ORDER BY group_num, row_id)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY user_id, group_num)
)
SELECT q.row_id, q.group_num, q.user_id, {_MERGED_STATE_EXPRS}
FROM ({FEED_QUESTIONS}) q
ASOF LEFT JOIN later ON later.user_id = q.user_id AND later.group_num < q.group_num
LEFT JOIN ({SAVED_STATE}) earlier ON earlier.user_id = q.user_id
"""
