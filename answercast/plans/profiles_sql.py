"""DuckDB SQL equivalents of the feature profiling jobs, using default settings."""

from answercast.columns import FEATURES, PRIOR_VALUES, USER_FEATURES
from answercast.plans.evaluation_sql import METRICS_TEMPLATE
from answercast.plans.history_sql import NUMBERED_ANSWERS, TRAINING_FEATURES
from answercast.plans.scoring_sql import SCORING_FEATURES, USER_FEATURES_FROM_STATE
from answercast.plans.state_sql import STATE_AGGREGATES_TEMPLATE

_UNPIVOT_FEATURES = f"unnest({list(FEATURES)}) AS feature_name, unnest([{', '.join(FEATURES)}]::DOUBLE[]) AS value"

FEATURE_VALUES = f"""
SELECT * FROM (SELECT answered_correctly, {_UNPIVOT_FEATURES} FROM ({TRAINING_FEATURES})) WHERE value <> -99
"""

EXACT_FEATURE_AUC = f"""
SELECT feature_name, row_count, auc
FROM ({METRICS_TEMPLATE.format(keys="feature_name", cases=f"SELECT *, value AS p FROM ({FEATURE_VALUES})")})
"""

FEATURE_DRIFT = f"""
SELECT source, feature_name, count(*) AS row_count, count(*) FILTER (value = -99) AS missing_rows,
       min(nullif(value, -99)) AS min_value, avg(nullif(value, -99)) AS mean_value,
       max(nullif(value, -99)) AS max_value, stddev_pop(nullif(value, -99)) AS std_value
FROM (
    SELECT 'training' AS source, {_UNPIVOT_FEATURES} FROM ({TRAINING_FEATURES})
    UNION ALL SELECT 'scoring', {_UNPIVOT_FEATURES} FROM ({SCORING_FEATURES})
)
GROUP BY source, feature_name
"""

TRAINING_SCORING_SKEW = f"""
WITH e AS (
    SELECT user_id, timestamp_ms, {", ".join(PRIOR_VALUES)},
           {STATE_AGGREGATES_TEMPLATE.format(all="OVER earlier", recent=") OVER recent")}
    FROM ({NUMBERED_ANSWERS}) a
    WINDOW earlier AS (PARTITION BY user_id ORDER BY a.answered ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           recent AS (PARTITION BY user_id ORDER BY a.answered ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING)
),
gaps AS (
    SELECT unnest({list(USER_FEATURES)}) AS feature_name,
           unnest([{", ".join(f"abs(scored.{name} - trained.{name})" for name in USER_FEATURES)}]) AS gap
    FROM (SELECT user_id, {USER_FEATURES_FROM_STATE} FROM e) scored
    JOIN ({TRAINING_FEATURES}) trained USING (user_id, answered)
)
SELECT feature_name, count(*) AS row_count, count(*) FILTER (gap > 0.0001) AS differing_rows,
       coalesce(max(gap) FILTER (gap > 0.0001), 0) AS max_difference
FROM gaps GROUP BY feature_name
"""

_RECENT_ACCURACIES = " UNION ALL ".join(f"""
    SELECT {size} AS window_size, answered_correctly,
           avg(answered_correctly)
               OVER (PARTITION BY user_id ORDER BY answered ROWS BETWEEN {size} PRECEDING AND 1 PRECEDING) AS p
    FROM ({NUMBERED_ANSWERS}) QUALIFY answered > 0
    """ for size in (5, 10, 15, 30, 50, 100))

RECENT_WINDOW_SWEEP = f"""
SELECT window_size, row_count, auc FROM ({METRICS_TEMPLATE.format(keys="window_size", cases=_RECENT_ACCURACIES)})
"""
