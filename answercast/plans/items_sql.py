"""DuckDB SQL equivalents of the question feature jobs, using default settings."""

from answercast.columns import QUESTION_FEATURES
from answercast.plans.feed_sql import LABELLED_QUESTIONS

ANSWERS = "SELECT * FROM interactions WHERE content_type_id = 0"

_QUESTION_COUNTS_TEMPLATE = """
SELECT question_id AS content_id,
       coalesce(part_num, 0) AS part_num,
       coalesce(nullif(tags, ''), '0') AS tags,
       count(a.content_id) AS answered,
       coalesce(sum(a.answered_correctly), 0)::BIGINT AS answered_correctly
FROM questions LEFT JOIN ({answers}) a ON a.content_id = question_id
GROUP BY 1, 2, 3
"""
_POOLED_ACCURACY_TEMPLATE = (
    "(sum(answered_correctly) {over} + 10) / (sum(answered) {over} + 20)"
)
_EXPLODED_TAGS_TEMPLATE = """
SELECT *, unnest(string_split(tags, ' ')) AS tag, generate_subscripts(string_split(tags, ' '), 1)::INT AS tag_position
FROM ({counted})
"""
_ITEM_FEATURES_TEMPLATE = f"""
WITH counted AS ({_QUESTION_COUNTS_TEMPLATE}),
tagged AS (
    SELECT content_id, {_POOLED_ACCURACY_TEMPLATE.format(over="OVER (PARTITION BY tag)")} AS accuracy
    FROM ({_EXPLODED_TAGS_TEMPLATE.format(counted="FROM counted")})
),
tag_summary AS (
    SELECT content_id, min(accuracy) AS min_tag_accuracy, avg(accuracy) AS avg_tag_accuracy,
           max(accuracy) AS max_tag_accuracy, count(*)::INT AS tag_count
    FROM tagged GROUP BY content_id
),
rated AS (
    SELECT *, (answered_correctly + 10) / (answered + 20) AS question_accuracy,
           {_POOLED_ACCURACY_TEMPLATE.format(over="OVER (PARTITION BY part_num)")} AS part_accuracy
    FROM counted
)
SELECT *,
       question_accuracy - part_accuracy AS diff_question_part,
       question_accuracy - min_tag_accuracy AS diff_question_min_tag,
       question_accuracy - avg_tag_accuracy AS diff_question_avg_tag,
       question_accuracy - max_tag_accuracy AS diff_question_max_tag
FROM rated JOIN tag_summary USING (content_id)
"""

QUESTION_COUNTS = _QUESTION_COUNTS_TEMPLATE.format(answers=ANSWERS)

QUESTION_TAGS = _EXPLODED_TAGS_TEMPLATE.format(counted=QUESTION_COUNTS)

ITEM_ACCURACY = f"""
SELECT content_id, answered, answered_correctly, (answered_correctly + 10) / (answered + 20) AS question_accuracy
FROM ({QUESTION_COUNTS})
"""

QUESTION_ACCURACY = f"SELECT content_id, question_accuracy FROM ({ITEM_ACCURACY})"

ANSWERS_WITH_ACCURACY = (
    f"SELECT * FROM ({ANSWERS}) LEFT JOIN ({QUESTION_ACCURACY}) USING (content_id)"
)

FEED_ANSWERS_WITH_ACCURACY = f"SELECT * FROM ({LABELLED_QUESTIONS}) LEFT JOIN ({QUESTION_ACCURACY}) USING (content_id)"

PART_ACCURACY = f"""
SELECT part_num, count(*) AS question_count, sum(answered)::BIGINT AS answered,
       sum(answered_correctly)::BIGINT AS answered_correctly, {_POOLED_ACCURACY_TEMPLATE.format(over="")} AS part_accuracy
FROM ({QUESTION_COUNTS}) GROUP BY part_num
"""

TAG_ACCURACY = f"""
SELECT tag, sum(answered)::BIGINT AS answered, sum(answered_correctly)::BIGINT AS answered_correctly,
       {_POOLED_ACCURACY_TEMPLATE.format(over="")} AS tag_accuracy
FROM ({QUESTION_TAGS}) GROUP BY tag
"""

ITEM_TAG_ACCURACY = f"""
SELECT content_id, tag_position, tag, tag_accuracy FROM ({QUESTION_TAGS}) JOIN ({TAG_ACCURACY}) USING (tag)
"""

ITEM_FEATURE_TABLE = _ITEM_FEATURES_TEMPLATE.format(answers=ANSWERS)

REFRESHED_ITEM_FEATURES = _ITEM_FEATURES_TEMPLATE.format(
    answers=f"({ANSWERS}) UNION ALL BY NAME ({LABELLED_QUESTIONS})"
)

ENRICHED_ANSWERS = f"""
SELECT row_id, user_id, content_id, a.answered_correctly, {", ".join(QUESTION_FEATURES)}
FROM ({ANSWERS}) a LEFT JOIN ({ITEM_FEATURE_TABLE}) USING (content_id)
"""

UNKNOWN_ITEMS = """
SELECT source, content_id, count(*) AS row_count, count(DISTINCT user_id) AS user_count, min(row_id) AS first_row_id
FROM (SELECT 'log' AS source, * FROM interactions UNION ALL BY NAME SELECT 'feed' AS source, * FROM scoring_events)
WHERE content_type_id = 0 AND content_id NOT IN (SELECT question_id FROM questions)
GROUP BY source, content_id
"""

EXACT_USERS_PER_ITEM = f"""
WITH members AS (
    SELECT content_id, 'question' AS kind, content_id::VARCHAR AS name FROM ({QUESTION_COUNTS})
    UNION ALL SELECT content_id, 'part', part_num::VARCHAR FROM ({QUESTION_COUNTS})
    UNION ALL SELECT content_id, 'tag', tag FROM ({QUESTION_TAGS})
)
SELECT kind, name, count(DISTINCT user_id) AS user_count
FROM ({ANSWERS}) JOIN members USING (content_id) GROUP BY kind, name
"""

LEAVE_USER_OUT_ACCURACY = f"""
SELECT user_id, content_id,
       q.answered - count(*) AS other_answered,
       (q.answered_correctly - sum(a.answered_correctly))::BIGINT AS other_correct,
       (other_correct + 10) / (other_answered + 20) AS question_accuracy
FROM ({ANSWERS}) a JOIN ({QUESTION_COUNTS}) q USING (content_id)
GROUP BY user_id, content_id, q.answered, q.answered_correctly
"""

PRIOR_STRENGTH_SWEEP = f"""
WITH trials AS (
    SELECT *, unnest([1, 2, 5, 10, 20, 50, 100]) AS prior_count
    FROM ({ANSWERS}) JOIN ({LEAVE_USER_OUT_ACCURACY}) USING (user_id, content_id)
),
predicted AS (SELECT *, (other_correct + prior_count) / (other_answered + 2 * prior_count) AS p FROM trials)
SELECT prior_count, count(*) AS row_count, avg(-ln(if(answered_correctly = 1, p, 1 - p))) AS logloss
FROM predicted GROUP BY prior_count
"""
