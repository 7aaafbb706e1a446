"""DuckDB reference queries for the feed jobs."""

INTEGER_LIST_REGEX = (
    r"'\s*\[\s*(-?(0|[1-9][0-9]*)\s*(,\s*-?(0|[1-9][0-9]*)\s*)*)?\]\s*'"
)

_LABEL_ALIGNMENT_CTES = f"""
WITH groups AS (
    SELECT group_num, count(*) AS row_count, count(*) FILTER (content_type_id = 0) AS question_count,
           first(prior_group_answers_correct ORDER BY row_id) AS carried
    FROM scoring_events GROUP BY group_num
),
paired AS (
    SELECT *, lead(group_num) OVER w AS label_group_num, lead(carried) OVER w AS list_text
    FROM groups WINDOW w AS (ORDER BY group_num)
),
lists AS (
    SELECT *,
           if(regexp_full_match(list_text, {INTEGER_LIST_REGEX}), regexp_extract_all(list_text, '-?[0-9]+'), NULL) AS labels
    FROM paired
),
elements AS (SELECT group_num, unnest(labels) AS element, generate_subscripts(labels, 1) AS place FROM lists),
matched AS (
    SELECT *, try_cast(element AS INT) AS answered_correctly
    FROM (SELECT *, row_number() OVER (PARTITION BY group_num ORDER BY row_id) AS place FROM scoring_events)
    LEFT JOIN elements USING (group_num, place)
    WHERE content_type_id = 0
),
audit AS (
    SELECT group_num, row_count, question_count, label_group_num, len(labels) AS label_count,
           CASE WHEN label_group_num IS NULL THEN 'pending'
                WHEN list_text IS NULL THEN 'missing'
                WHEN labels IS NULL THEN 'malformed'
                WHEN len(labels) = 0 THEN 'empty'
                WHEN len(labels) <> row_count THEN 'wrong_length'
                WHEN group_num IN (SELECT group_num FROM matched WHERE coalesce(answered_correctly, -1) NOT IN (0, 1))
                    THEN 'bad_label'
                ELSE 'ok' END AS status
    FROM lists
)
"""

FEED_GROUP_AUDIT = f"{_LABEL_ALIGNMENT_CTES} SELECT * FROM audit"

FEED_QUESTIONS = """
SELECT row_id, group_num, user_id, content_id, timestamp_ms, prior_question_elapsed_time,
       prior_question_had_explanation::DOUBLE AS prior_question_had_explanation
FROM scoring_events WHERE content_type_id = 0
"""

ALIGNED_LABELS = f"""
{_LABEL_ALIGNMENT_CTES}
SELECT row_id, group_num, user_id, content_id, answered_correctly, label_group_num
FROM matched JOIN audit USING (group_num) WHERE status = 'ok'
"""

LABELLED_QUESTIONS = f"""
SELECT q.*, answered_correctly, label_group_num FROM ({FEED_QUESTIONS}) q JOIN ({ALIGNED_LABELS}) USING (row_id)
"""

RETURNING_AND_NEW_USERS = f"""
WITH labelled AS ({ALIGNED_LABELS})
SELECT *,
       user_id IN (SELECT user_id FROM user_summaries)
       OR EXISTS (FROM labelled l WHERE l.user_id = v.user_id AND l.group_num < v.group_num) AS is_returning
FROM (SELECT group_num, user_id, count(*) AS question_count FROM ({FEED_QUESTIONS}) GROUP BY group_num, user_id) v
"""

ANSWERS_WITH_FEEDBACK = f"""
SELECT source, row_id, timestamp_ms, user_id, content_id, answered_correctly,
       prior_question_elapsed_time, prior_question_had_explanation
FROM (
    SELECT 'log' AS source, * FROM interactions WHERE content_type_id = 0
    UNION ALL BY NAME SELECT 'feed' AS source, * FROM ({LABELLED_QUESTIONS})
)
"""

REPLAY_FEED = """
WITH events AS (
    SELECT *, dense_rank() OVER (PARTITION BY user_id ORDER BY timestamp_ms) AS turn
    FROM (SELECT DISTINCT * FROM interactions)
),
cut AS (SELECT *, (dense_rank() OVER (PARTITION BY turn ORDER BY user_id) - 1) // 25 AS piece FROM events),
grouped AS (SELECT *, dense_rank() OVER (ORDER BY turn, piece) - 1 AS group_num FROM cut),
lists AS (
    SELECT min(row_id) AS row_id,
           lag('[' || string_agg(answered_correctly, ', ' ORDER BY row_id) || ']', 1, '[]') OVER (ORDER BY group_num)
               AS prior_group_answers_correct
    FROM grouped GROUP BY group_num
)
SELECT row_id, group_num, timestamp_ms, user_id, content_id, content_type_id, task_container_id,
       prior_question_elapsed_time,
       CASE prior_question_had_explanation WHEN 1 THEN true WHEN 0 THEN false END AS prior_question_had_explanation,
       prior_group_answers_correct
FROM grouped LEFT JOIN lists USING (row_id)
"""
