"""DuckDB SQL equivalents of the user history jobs, using default settings."""

from answercast.columns import QUESTION_FEATURES, PRIOR_VALUES, USER_FEATURES
from answercast.plans.items_sql import ITEM_FEATURE_TABLE, ANSWERS_WITH_ACCURACY

NUMBERED_ANSWERS = f"""
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp_ms, row_id) - 1 AS answered
FROM ({ANSWERS_WITH_ACCURACY})
"""

ITEM_INPUTS = ", ".join(
    f"coalesce(items.{name}, -99) AS {name}" for name in QUESTION_FEATURES
)

_USER_WINDOW = "PARTITION BY user_id ORDER BY answered"
_PRECEDING_ROWS_WINDOW = (
    f"{_USER_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)

ACCURACY_HISTORY = f"""
SELECT user_id, answered, row_id,
       coalesce(avg(answered_correctly) OVER ({_PRECEDING_ROWS_WINDOW}), -99) AS cum_accuracy,
       coalesce(avg(answered_correctly) OVER recent, -99) AS recent_accuracy,
       if(answered > 15, recent_accuracy - cum_accuracy, -99) AS trend_accuracy
FROM ({NUMBERED_ANSWERS})
WINDOW recent AS ({_USER_WINDOW} ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING)
"""

_PRIOR_SUM = f"if({{x}} IS NULL, NULL, sum({{x}}) OVER ({_USER_WINDOW})) AS sum_{{x}}"
_PRIOR_FEATURES = f"""
coalesce({{x}}, -99) AS {{x}},
coalesce(sum_{{x}} / nullif(answered, 0), -99) AS cum_avg_{{x}},
coalesce((sum_{{x}} - coalesce(lag(sum_{{x}}, 15) OVER ({_USER_WINDOW}), 0)) / nullif(least(answered, 15), 0), -99)
    AS recent_avg_{{x}}
"""

PRIOR_QUESTION_HISTORY = f"""
SELECT user_id, answered, row_id, {", ".join(_PRIOR_FEATURES.format(x=name) for name in PRIOR_VALUES)}
FROM (SELECT *, {", ".join(_PRIOR_SUM.format(x=name) for name in PRIOR_VALUES)} FROM ({NUMBERED_ANSWERS}))
"""

SCORE_HISTORY = f"""
WITH scored AS (SELECT *, answered_correctly - question_accuracy + 1 AS score FROM ({NUMBERED_ANSWERS})),
summed AS (SELECT *, if(lag(score) OVER ({_USER_WINDOW}) IS NULL, 0, sum(score) OVER ({_PRECEDING_ROWS_WINDOW})) AS total FROM scored)
SELECT user_id, answered, row_id,
       coalesce(total / nullif(answered, 0), -99) AS cum_avg_score,
       coalesce((total - lag(total, 15, 0) OVER ({_USER_WINDOW})) / nullif(least(answered, 15), 0), -99)
           AS recent_avg_score,
       if(answered > 15, recent_avg_score - cum_avg_score, -99) AS trend_avg_score
FROM summed
"""

USAGE_FREQUENCY = f"""
SELECT user_id, answered, row_id, timestamp_ms,
       if(timestamp_ms = 0, -99, (answered + 1) / (timestamp_ms / 86400000)) AS frequency_of_use
FROM ({NUMBERED_ANSWERS})
"""

TRAINING_FEATURES = f"""
WITH histories AS (
    FROM ({ACCURACY_HISTORY})
    JOIN ({PRIOR_QUESTION_HISTORY}) USING (user_id, answered, row_id)
    JOIN ({SCORE_HISTORY}) USING (user_id, answered, row_id)
    JOIN ({USAGE_FREQUENCY}) USING (user_id, answered, row_id)
)
SELECT user_id, row_id, {ITEM_INPUTS}, {", ".join(f"histories.{name}" for name in USER_FEATURES)}, a.answered_correctly
FROM histories
JOIN ({NUMBERED_ANSWERS}) a USING (user_id, answered, row_id)
LEFT JOIN ({ITEM_FEATURE_TABLE}) items USING (content_id)
"""

BUNDLE_SAFE_ACCURACY = f"""
WITH bundled AS (
    SELECT user_id, answered + 1 AS answer_num, row_id,
           min(answered) OVER (PARTITION BY user_id, timestamp_ms) AS answered
    FROM ({NUMBERED_ANSWERS})
)
SELECT bundled.*, cum_accuracy, recent_accuracy, trend_accuracy
FROM bundled JOIN ({ACCURACY_HISTORY}) USING (user_id, answered)
"""
