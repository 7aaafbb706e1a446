"""Explicit schemas for every table the library reads."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()


def schema(**types: DataType) -> StructType:
    """Build a schema of nullable columns in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# One row per question answered or lecture watched. CSV columns are matched by position.
LOG_SCHEMA = schema(
    row_id=BIGINT,
    timestamp_ms=BIGINT,
    user_id=BIGINT,
    content_id=BIGINT,
    content_type_id=INT,
    task_container_id=BIGINT,
    user_answer=INT,
    answered_correctly=INT,
    prior_question_elapsed_time=DOUBLE,
    prior_question_had_explanation=DOUBLE,
)

CATALOGUE_SCHEMA = schema(question_id=BIGINT, part_num=INT, tags=STRING)

# Grouped events to be scored. The first row of each group contains the previous group's labels.
FEED_SCHEMA = schema(
    row_id=BIGINT,
    group_num=BIGINT,
    timestamp_ms=BIGINT,
    user_id=BIGINT,
    content_id=BIGINT,
    content_type_id=INT,
    task_container_id=BIGINT,
    prior_question_elapsed_time=DOUBLE,
    prior_question_had_explanation=BOOLEAN,
    prior_group_answers_correct=STRING,
)

# Per-user state for scoring: five running totals and four arrays of recent values, oldest first.
USER_STATE_SCHEMA = schema(
    user_id=BIGINT,
    answered=BIGINT,
    correct=BIGINT,
    recent_history_answered_correctly=ArrayType(INT),
    correct_baseline=DOUBLE,
    recent_history_question_accuracy=ArrayType(DOUBLE),
    cum_prior_question_elapsed_time=DOUBLE,
    recent_history_prior_question_elapsed_time=ArrayType(DOUBLE),
    cum_prior_question_had_explanation=DOUBLE,
    recent_history_prior_question_had_explanation=ArrayType(DOUBLE),
)

# Uploaded log files, one row per raw line. `line_id` increases in arrival order.
UPLOADS_SCHEMA = schema(
    line_id=BIGINT, file_name=STRING, line_no=BIGINT, line_text=STRING
)

# Boosted trees, one row per node. Split nodes have a feature name; leaf nodes add `leaf_value` to the log-odds.
MODEL_NODES_SCHEMA = schema(
    node_id=BIGINT,
    model=STRING,
    iteration=INT,
    is_root=BOOLEAN,
    feature_name=STRING,
    threshold=DOUBLE,
    left_id=BIGINT,
    right_id=BIGINT,
    missing_id=BIGINT,
    gain=DOUBLE,
    leaf_value=DOUBLE,
)

# Predictions with the most informative columns from the wide prediction table.
PREDICTION_SUMMARY_SCHEMA = schema(
    row_id=BIGINT,
    group_num=BIGINT,
    answered_correctly=DOUBLE,
    user_id=BIGINT,
    content_id=BIGINT,
    question_accuracy=DOUBLE,
    avg_tag_accuracy=DOUBLE,
    tag_count=INT,
    answered=BIGINT,
    correct=BIGINT,
    correct_baseline=DOUBLE,
    recent_history_answered_correctly=ArrayType(INT),
    recent_history_question_accuracy=ArrayType(DOUBLE),
)

EVALUATION_SCHEMA = schema(
    logloss=DOUBLE, auc=DOUBLE, iteration=INT, eval_set=STRING, model=STRING
)

IMPORTANCE_SCHEMA = schema(model=STRING, feature_name=STRING, feature_importance=DOUBLE)
