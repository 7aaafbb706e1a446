"""DuckDB SQL over the input tables for the expected published output after the whole feed is scored."""

from answercast.plans.scoring_sql import WIDE_PREDICTIONS
from answercast.plans.state_sql import STATE_AFTER_FEEDBACK

PUBLISHED_USERS = f"""
WITH scored AS (
    SELECT user_id, count(*) AS prediction_count, avg(answered_correctly) AS mean_probability
    FROM ({WIDE_PREDICTIONS}) GROUP BY user_id
)
SELECT * REPLACE (coalesce(prediction_count, 0) AS prediction_count)
FROM ({STATE_AFTER_FEEDBACK}) FULL JOIN scored USING (user_id)
"""
