"""Column names shared across modules."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

LABEL = "answered_correctly"
LABEL_LIST = "prior_group_answers_correct"
PROBABILITY = "probability"

# Both columns describe the previous question bundle, not the current event.
ELAPSED = "prior_question_elapsed_time"
EXPLAINED = "prior_question_had_explanation"
PRIOR_VALUES = (ELAPSED, EXPLAINED)

# Sort keys for a user's events in the log and in the feed.
LOG_ORDER = ("timestamp_ms", "row_id")
FEED_ORDER = ("group_num", "row_id")

FEED_IDS = ("row_id", "group_num", "user_id")
# In predictions, the label column holds the probability of a correct answer.
PREDICTION_COLUMNS = ("row_id", LABEL, "group_num")

# Feature columns in the order the model expects, and the sentinel for missing values.
QUESTION_FEATURES = (
    "question_accuracy",
    "part_accuracy",
    "min_tag_accuracy",
    "avg_tag_accuracy",
    "max_tag_accuracy",
    "diff_question_part",
    "diff_question_avg_tag",
    "diff_question_min_tag",
    "diff_question_max_tag",
    "tag_count",
)
USER_FEATURES = (
    "answered",
    "prior_question_elapsed_time",
    "cum_avg_prior_question_elapsed_time",
    "recent_avg_prior_question_elapsed_time",
    "prior_question_had_explanation",
    "cum_avg_prior_question_had_explanation",
    "recent_avg_prior_question_had_explanation",
    "timestamp_ms",
    "frequency_of_use",
    "cum_accuracy",
    "recent_accuracy",
    "trend_accuracy",
    "cum_avg_score",
    "recent_avg_score",
    "trend_avg_score",
)
FEATURES = QUESTION_FEATURES + USER_FEATURES
MISSING_VALUE = -99


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(
    df: DataFrame, required_columns: Iterable[str], table_name: str
) -> None:
    """Raise `MissingColumnsError` listing every required column that is missing from `df`."""
    existing_columns = set(df.columns)
    missing_columns = [
        name for name in required_columns if name not in existing_columns
    ]
    if missing_columns:
        raise MissingColumnsError(
            f"{table_name} is missing required columns: {', '.join(missing_columns)}"
        )
