"""DuckDB SQL equivalent of the user state refresh, using the default settings."""

from answercast.plans.ingest_sql import MERGED_LOG
from answercast.plans.state_sql import LOG_STATE

REFRESHED_STATE = f"""
WITH merged AS ({MERGED_LOG}),
changes AS (
    SELECT user_id, count(*) FILTER (first_label IS NULL) AS added_answers,
           count(*) FILTER (first_label <> answered_correctly) AS regraded_answers
    FROM merged LEFT JOIN (SELECT DISTINCT row_id, answered_correctly AS first_label FROM interactions) USING (row_id)
    WHERE content_type_id = 0 GROUP BY user_id
)
SELECT * FROM ({LOG_STATE.replace("FROM interactions", "FROM merged")}) JOIN changes USING (user_id)
"""
