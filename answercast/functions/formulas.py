"""Feature and loss formulas shared by training and scoring."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from answercast.columns import LABEL, MISSING_VALUE
from answercast.settings import Settings

MS_PER_DAY = 86_400_000


def is_question() -> Column:
    """Return true for question events and false for lectures."""
    return F.col("content_type_id") == 0


def fill_missing(value: Column) -> Column:
    """Replace nulls with the `MISSING_VALUE` sentinel that the models expect."""
    return F.coalesce(value, F.lit(MISSING_VALUE))


def smoothed_accuracy(
    correct_count: Column, answer_count: Column, settings: Settings
) -> Column:
    """Compute the Beta-Binomial posterior mean, which shrinks small samples toward the prior."""
    return (correct_count + settings.prior_correct) / (
        answer_count + (settings.prior_correct + settings.prior_wrong)
    )


def adjusted_score() -> Column:
    """Compute a difficulty-adjusted score from 0 to 2: high for solving a hard question, low for failing an easy one."""
    return F.col(LABEL) - F.col("question_accuracy") + 1


def questions_per_day(answer_count: Column, timestamp_ms: Column) -> Column:
    """Compute the number of questions per elapsed day, including the current question."""
    return fill_missing(F.try_divide(answer_count + 1, timestamp_ms / MS_PER_DAY))


def average_features(
    name: str,
    total: Column,
    recent_total: Column,
    answer_count: Column,
    window_size: int,
) -> dict[str, Column]:
    """Build `cum_<name>` and `recent_<name>`, the means over all answers and over recent answers."""
    cumulative_mean, recent_mean = _cumulative_and_recent_means(
        total, recent_total, answer_count, window_size
    )
    return {
        f"cum_{name}": fill_missing(cumulative_mean),
        f"recent_{name}": fill_missing(recent_mean),
    }


def average_and_trend_features(
    name: str,
    total: Column,
    recent_total: Column,
    answer_count: Column,
    window_size: int,
) -> dict[str, Column]:
    """Build the `average_features` plus `trend_<name>`, the recent mean minus the cumulative mean.

    The trend is missing until the history is longer than the window.
    """
    cumulative_mean, recent_mean = _cumulative_and_recent_means(
        total, recent_total, answer_count, window_size
    )
    trend = F.when(answer_count > window_size, recent_mean - cumulative_mean)
    return {
        **average_features(name, total, recent_total, answer_count, window_size),
        f"trend_{name}": fill_missing(trend),
    }


def log_loss(probability: Column, label: Column) -> Column:
    """Compute the negative log-likelihood of the observed label."""
    return -F.ln(F.when(label == 1, probability).otherwise(1 - probability))


def summed_log_loss(
    probability: Column, correct_count: Column, wrong_count: Column
) -> Column:
    """Compute the total `log_loss` from counts of correct and wrong answers with the same predicted probability."""
    return -correct_count * F.ln(probability) - wrong_count * F.ln(1 - probability)


def _cumulative_and_recent_means(
    total: Column, recent_total: Column, answer_count: Column, window_size: int
) -> tuple[Column, Column]:
    return F.try_divide(total, answer_count), F.try_divide(
        recent_total, F.least(answer_count, F.lit(window_size))
    )
