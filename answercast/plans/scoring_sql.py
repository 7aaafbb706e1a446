"""DuckDB SQL equivalents of the scoring jobs, using default settings."""

from answercast.columns import FEATURES, PRIOR_VALUES, USER_FEATURES
from answercast.operators.state import LIST_COLUMNS
from answercast.plans.feed_sql import FEED_QUESTIONS
from answercast.plans.history_sql import ITEM_INPUTS, TRAINING_FEATURES
from answercast.plans.items_sql import ITEM_FEATURE_TABLE
from answercast.plans.state_sql import ATTACHED_STATE, STATE_AS_OF_GROUP

_N = "nullif(answered, 0)"
_M = "nullif(least(answered, 15), 0)"
_PRIOR_FEATURES = f"""
coalesce(e.{{x}}, -99) AS {{x}},
coalesce((cum_{{x}} + e.{{x}}) / {_N}, -99) AS cum_avg_{{x}},
coalesce((coalesce(list_sum(recent_history_{{x}}[2:]), 0) + e.{{x}}) / {_M}, -99) AS recent_avg_{{x}}
"""

# Select list for the 15 user features. Expects a table `e` of events joined with user state.
USER_FEATURES_FROM_STATE = f"""
answered,
{", ".join(_PRIOR_FEATURES.format(x=name) for name in PRIOR_VALUES)},
coalesce(e.timestamp_ms, 0) AS timestamp_ms,
coalesce((answered + 1) / (nullif(e.timestamp_ms, 0) / 86400000), -99) AS frequency_of_use,
coalesce(correct / {_N}, -99) AS cum_accuracy,
coalesce(list_sum(recent_history_answered_correctly) / {_M}, -99) AS recent_accuracy,
if(answered > 15, recent_accuracy - cum_accuracy, -99) AS trend_accuracy,
coalesce((correct - correct_baseline + answered) / {_N}, -99) AS cum_avg_score,
if(answered > 0 AND list_count(recent_history_question_accuracy) = len(recent_history_question_accuracy),
   (list_sum(recent_history_answered_correctly) - list_sum(recent_history_question_accuracy) + {_M}) / {_M},
   -99) AS recent_avg_score,
if(answered > 15 AND recent_avg_score <> -99, recent_avg_score - cum_avg_score, -99) AS trend_avg_score
"""

# Predicted probability `p` for every row of `{cases}` after each boosting iteration of each model.
STAGED_PROBABILITIES = f"""
WITH RECURSIVE
cases AS MATERIALIZED (SELECT row_number() OVER () AS case_id, * FROM ({{cases}})),
inputs AS MATERIALIZED (
    SELECT case_id, unnest({list(FEATURES)}) AS feature_name, unnest([{", ".join(FEATURES)}]::DOUBLE[]) AS value
    FROM cases
),
walk AS (
    SELECT case_id, unnest((SELECT list(node_id) FROM model_nodes WHERE is_root)) AS node_id FROM cases
    UNION ALL
    SELECT case_id,
           CASE WHEN value = -99 AND missing_id IS NOT NULL THEN missing_id
                WHEN value <= threshold THEN left_id ELSE right_id END
    FROM walk JOIN model_nodes USING (node_id) JOIN inputs USING (case_id, feature_name)
),
staged AS (
    SELECT case_id, model, iteration,
           sum(coalesce(sum(leaf_value), 0)) OVER (PARTITION BY case_id, model ORDER BY iteration) AS log_odds,
           iteration = max(iteration) OVER (PARTITION BY case_id, model) AS is_last
    FROM walk JOIN model_nodes USING (node_id) GROUP BY case_id, model, iteration
)
SELECT *, 1 / (1 + exp(-log_odds)) AS p FROM staged JOIN cases USING (case_id)
"""

FEATURES_FROM_SAVED_STATE = f"""
SELECT row_id, group_num, user_id, {USER_FEATURES_FROM_STATE}
FROM (FROM ({FEED_QUESTIONS}) JOIN ({ATTACHED_STATE}) USING (row_id, group_num, user_id)) e
"""

SCORING_MATRIX = f"""
WITH events AS (
    SELECT row_id, group_num, user_id, content_id, correct, correct_baseline, {", ".join(LIST_COLUMNS)},
           {USER_FEATURES_FROM_STATE}
    FROM (FROM ({FEED_QUESTIONS}) JOIN ({STATE_AS_OF_GROUP}) USING (row_id, group_num, user_id)) e
)
SELECT row_id, group_num, user_id, content_id, {ITEM_INPUTS}, {", ".join(f"events.{name}" for name in USER_FEATURES)},
       correct, correct_baseline, {", ".join(LIST_COLUMNS)}
FROM events LEFT JOIN ({ITEM_FEATURE_TABLE}) items USING (content_id)
"""

SCORING_FEATURES = (
    f"SELECT row_id, group_num, user_id, {', '.join(FEATURES)} FROM ({SCORING_MATRIX})"
)

PREDICTIONS = f"""
SELECT row_id, p AS answered_correctly, group_num
FROM ({STAGED_PROBABILITIES.format(cases=SCORING_FEATURES)}) WHERE model = 'primary' AND is_last
"""

WIDE_PREDICTIONS = (
    f"SELECT * FROM ({SCORING_MATRIX}) JOIN ({PREDICTIONS}) USING (row_id, group_num)"
)

SCORED_LOG = f"""
SELECT user_id, answered, row_id, answered_correctly,
       max(p) FILTER (model = 'primary') AS primary_probability,
       max(p) FILTER (model = 'challenger') AS challenger_probability
FROM ({STAGED_PROBABILITIES.format(cases=TRAINING_FEATURES)}) WHERE is_last GROUP BY 1, 2, 3, 4
"""
