"""DuckDB SQL equivalents of the ingestion jobs."""

from answercast.sources.schemas import LOG_SCHEMA

_INTEGER_FIELDS_SCHEMA = LOG_SCHEMA.fields[:8]
_INTEGER_FIELD_EXPRS = ", ".join(
    f"if(regexp_full_match(f[{position}], '-?[0-9]+'), try_cast(f[{position}] AS {field.dataType.simpleString()}), NULL)"
    f" AS {field.name}"
    for position, field in enumerate(_INTEGER_FIELDS_SCHEMA, start=1)
)

PARSED_LINES = rf"""
WITH fields AS (
    SELECT *, [trim(x, ' ') FOR x IN string_split(regexp_replace(line_text, '\r$', ''), ',')] AS f FROM log_uploads
),
typed AS (
    SELECT *, {_INTEGER_FIELD_EXPRS},
           if(regexp_full_match(f[9], '[0-9]+(\.[0-9]+)?'), try_cast(f[9] AS DOUBLE), NULL)
               AS prior_question_elapsed_time,
           CASE WHEN lower(f[10]) IN ('true', '1', '1.0') THEN 1
                WHEN lower(f[10]) IN ('false', '0', '0.0') THEN 0 END::DOUBLE AS prior_question_had_explanation
    FROM fields
)
SELECT *,
       coalesce(
           line_no > 1 AND len(f) = 10 AND {" AND ".join(f"{field.name} IS NOT NULL" for field in _INTEGER_FIELDS_SCHEMA)}
           AND (prior_question_elapsed_time IS NOT NULL OR lower(f[9]) IN ('', 'nan'))
           AND (prior_question_had_explanation IS NOT NULL OR lower(f[10]) IN ('', 'nan'))
           AND (content_type_id <> 0 OR answered_correctly IN (0, 1)),
           false
       ) AS is_good
FROM typed
"""

VALID_LINES = (
    f"SELECT line_id, {', '.join(LOG_SCHEMA.names)} FROM ({PARSED_LINES}) WHERE is_good"
)

REJECTED_LINES = f"""
SELECT line_id, file_name, line_no, line_text FROM ({PARSED_LINES}) WHERE line_no > 1 AND NOT is_good
"""

DEDUPLICATED_LINES = f"SELECT * FROM ({VALID_LINES}) QUALIFY line_id = max(line_id) OVER (PARTITION BY row_id)"

LOG_FILE_AUDIT = f"""
SELECT file_name,
       count(*) FILTER (line_no > 1) AS data_lines,
       count(*) FILTER (is_good) AS good_lines,
       count(*) FILTER (line_no > 1 AND len(f) <> 10) AS wrong_field_count,
       data_lines - good_lines - wrong_field_count AS bad_value,
       count(*) FILTER (is_good AND line_id > first_line) AS resent_lines
FROM (SELECT *, min(line_id) OVER (PARTITION BY is_good, row_id) AS first_line FROM ({PARSED_LINES}))
GROUP BY file_name
"""

MERGED_LOG = f"""
WITH changes AS (SELECT * EXCLUDE (line_id) FROM ({DEDUPLICATED_LINES}))
SELECT DISTINCT * FROM interactions WHERE row_id NOT IN (SELECT row_id FROM changes)
UNION ALL SELECT * FROM changes
"""

LOG_ORDER_AUDIT = """
WITH events AS (SELECT row_id, user_id, timestamp_ms, count(*) AS copies FROM interactions GROUP BY 1, 2, 3),
placed AS (
    SELECT *, row_number() OVER (ORDER BY row_id) AS place,
           max(timestamp_ms) OVER (PARTITION BY user_id ORDER BY row_id) - timestamp_ms AS lateness
    FROM events
)
SELECT user_id, count(*) AS events, sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (lateness > 0) AS late_events, max(lateness) AS max_lateness_ms,
       max(place) - min(place) + 1 = count(*) AS is_contiguous
FROM placed GROUP BY user_id
"""
