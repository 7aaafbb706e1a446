"""DuckDB SQL equivalents of the user jobs that do not use random sampling."""

from answercast.plans.items_sql import ANSWERS, QUESTION_TAGS, ANSWERS_WITH_ACCURACY

USER_COUNTS = """
SELECT user_id,
       count(*) FILTER (content_type_id = 0) AS answered,
       count(*) FILTER (content_type_id = 0 AND answered_correctly = 1) AS correct,
       count(DISTINCT content_id) FILTER (content_type_id = 0) AS distinct_questions,
       count(*) FILTER (content_type_id <> 0) AS lectures,
       max(timestamp_ms) AS last_timestamp_ms
FROM interactions GROUP BY user_id
"""

USER_TAG_ACCURACY = f"""
SELECT user_id, tag, count(*) AS answered, sum(answered_correctly)::BIGINT AS correct,
       (correct + 10) / (count(*) + 20) AS accuracy, avg(answered_correctly - question_accuracy + 1) AS avg_score
FROM ({ANSWERS_WITH_ACCURACY}) JOIN (SELECT content_id, tag FROM ({QUESTION_TAGS})) USING (content_id)
GROUP BY user_id, tag
"""

POWER_USERS = f"""
SELECT user_id, count(*) AS answered, (sum(count(*)) OVER ())::BIGINT AS total_answered
FROM ({ANSWERS}) GROUP BY user_id QUALIFY answered / total_answered >= 0.002
"""

LAST_ANSWERS_PER_USER = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY timestamp_ms DESC, row_id DESC) AS reverse_obs_num,
       row_id, timestamp_ms, content_id, answered_correctly
FROM ({ANSWERS}) QUALIFY reverse_obs_num <= 200
"""

FIRST_USERS = """
SELECT * EXCLUDE (task_container_id, user_answer) FROM interactions
QUALIFY dense_rank() OVER (ORDER BY user_id) <= 500
"""
