"""DuckDB reference queries for the evaluation jobs at their default settings."""

from answercast.plans.feed_sql import ALIGNED_LABELS
from answercast.plans.scoring_sql import (
    SCORED_LOG,
    SCORING_FEATURES,
    STAGED_PROBABILITIES,
)

# Metrics grouped by `{keys}` for `{cases}` with a score `p`. AUC uses the Mann-Whitney statistic with mean ranks for ties.
METRICS_TEMPLATE = """
SELECT {keys}, count(*) AS row_count, sum(answered_correctly)::BIGINT AS correct, avg(p) AS mean_probability,
       avg(try(-ln(if(answered_correctly = 1, p, 1 - p)))) AS logloss,
       (sum(answered_correctly * mean_rank) - correct * (correct + 1) / 2) / nullif(correct * (row_count - correct), 0)
           AS auc
FROM (
    SELECT {keys}, p, answered_correctly,
           rank() OVER (PARTITION BY {keys} ORDER BY p) + (count(*) OVER (PARTITION BY {keys}, p) - 1) / 2 AS mean_rank
    FROM ({cases})
)
GROUP BY {keys}
"""

_CASES = f"SELECT * FROM ({SCORING_FEATURES}) JOIN ({ALIGNED_LABELS}) USING (row_id, group_num, user_id)"
_STAGED_CASES = STAGED_PROBABILITIES.format(cases=_CASES)

PRIMARY_CASES = f"SELECT * FROM ({_STAGED_CASES}) WHERE model = 'primary' AND is_last"

EVAL_CURVE = f"""
SELECT logloss, auc, iteration, 'feed' AS eval_set, model
FROM ({METRICS_TEMPLATE.format(keys="model, iteration", cases=_STAGED_CASES)})
"""

EARLY_STOPPING = f"""
WITH RECURSIVE
figures AS MATERIALIZED (
    SELECT model, iteration, unnest(['logloss', 'auc']) AS metric, unnest([logloss, auc]) AS value FROM ({EVAL_CURVE})
),
watch AS (
    SELECT model, metric, 1 AS best_iteration, value AS best_value, 1 AS stop_iteration FROM figures WHERE iteration = 1
    UNION ALL
    SELECT model, metric, if(is_better, iteration, best_iteration), if(is_better, value, best_value), iteration
    FROM (
        SELECT *, if(metric = 'auc', value > best_value, value < best_value) AS is_better
        FROM watch JOIN figures USING (model, metric)
        WHERE iteration = stop_iteration + 1 AND stop_iteration < best_iteration + 50
    )
)
SELECT *, stop_iteration = best_iteration + 50 AS stopped_early
FROM watch QUALIFY stop_iteration = max(stop_iteration) OVER (PARTITION BY model, metric)
"""

SAVED_MODEL_IMPORTANCE = """
WITH grid AS (
    SELECT model, unnest((SELECT list(DISTINCT feature_name) FROM model_nodes WHERE feature_name IS NOT NULL))
        AS feature_name
    FROM (SELECT DISTINCT model FROM model_nodes)
)
SELECT model, feature_name, count(node_id) AS split_count,
       coalesce(avg(gain) / sum(avg(gain)) OVER (PARTITION BY model), 0) AS gain_share
FROM grid LEFT JOIN model_nodes USING (model, feature_name) GROUP BY model, feature_name
"""

_PREDICTORS = f"""
SELECT model AS predictor, p, answered_correctly FROM ({_STAGED_CASES}) WHERE is_last
UNION ALL
SELECT unnest(['question_accuracy', 'part_accuracy']),
       coalesce(nullif(unnest([question_accuracy, part_accuracy]), -99), 0.5), answered_correctly
FROM ({_CASES})
"""

BACKTEST_PREDICTORS = f"""
SELECT predictor, row_count, logloss, auc FROM ({METRICS_TEMPLATE.format(keys="predictor", cases=_PREDICTORS)})
"""

BACKTEST_BY_SEGMENT = METRICS_TEMPLATE.format(
    keys="part_num, history",
    cases=f"""
    SELECT if(question_id IS NULL, -1, coalesce(part_num, 0)) AS part_num, p, answered_correctly,
           CASE WHEN answered = 0 THEN 'new' WHEN answered <= 15 THEN 'short' ELSE 'long' END AS history
    FROM ({PRIMARY_CASES}) LEFT JOIN questions ON question_id = content_id
    """,
)

CALIBRATION_TABLE = f"""
SELECT least(floor(20 * p), 19)::INT AS bin_num, count(*) AS row_count, avg(p) AS mean_probability,
       avg(answered_correctly) AS observed_accuracy
FROM ({PRIMARY_CASES}) GROUP BY bin_num
"""

_LOG_CASES = f"""
SELECT unnest(['primary', 'challenger']) AS model, unnest([primary_probability, challenger_probability]) AS p,
       answered_correctly
FROM ({SCORED_LOG})
"""

EXACT_MODEL_AUC = f"SELECT * EXCLUDE (mean_probability) FROM ({METRICS_TEMPLATE.format(keys='model', cases=_LOG_CASES)})"
