"""Jobs that compute accuracy features for questions, test parts and tags."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answercast.columns import QUESTION_FEATURES, LABEL
from answercast.operators import ability, items, priors
from answercast.operators.feed import AlignedFeed
from answercast.operators.upserts import apply_feed_incrementally
from answercast.plans.run import RunContext
from answercast.settings import DEFAULT_SETTINGS, Settings
from answercast.sources.inputs import DataLocation, Inputs
from answercast.sources.stored import TableChanges, Overwrite


def item_accuracy(
    spark: SparkSession, data: DataLocation, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute per-question accuracy, smoothed so that rarely answered questions stay close to the prior."""
    return items.question_accuracy(
        RunContext(spark, data, settings=settings).question_counts, settings
    )


def part_accuracy(
    spark: SparkSession, data: DataLocation, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the accuracy of each test part, pooled over all answers to its questions."""
    return items.compute_part_accuracy(
        RunContext(spark, data, settings=settings).question_counts, settings
    )


def tag_accuracy(
    spark: SparkSession, data: DataLocation, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the accuracy of each skill tag, pooled over all answers to questions with that tag."""
    return items.compute_tag_accuracy(
        RunContext(spark, data, settings=settings).question_counts, settings
    )


def item_tag_accuracy(
    spark: SparkSession, data: DataLocation, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each question's tags with their accuracies, to show which skills make it difficult."""
    return items.question_tag_accuracy(
        RunContext(spark, data, settings=settings).question_counts, settings
    )


def item_features(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the question features to `item_features` and return the saved table."""
    return RunContext(spark, data, output, settings).save_item_features()


def enrich_with_items(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Join the ten saved question features to each answer. Features are null for unknown questions."""
    run = RunContext(spark, data, output, settings)
    enriched = items.with_item_features(run.answers, run.item_features)
    return enriched.select("row_id", "user_id", "content_id", LABEL, *QUESTION_FEATURES)


def refresh_item_features(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Incrementally update the stored question features with new labels from the feed.

    Only the first run on an `output` folder reads the log. Later runs start from the stored
    counts and apply only unprocessed labels.
    """
    run = RunContext(spark, data, output, settings)

    def build_feature_overwrite(question_counts: DataFrame) -> TableChanges:
        return {
            "item_features": Overwrite(items.item_features(question_counts, settings))
        }

    def add_labels(feed: AlignedFeed) -> TableChanges:
        return build_feature_overwrite(
            items.add_answer_counts(
                run.tables.read("item_features"), feed.labelled, settings
            )
        )

    run.tables.apply_once(
        "first-features", lambda: build_feature_overwrite(run.question_counts)
    )
    apply_feed_incrementally(run.tables, run.inputs.feed(), add_labels)
    return run.tables.read("item_features")


def unknown_items(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return row and user counts for questions in the log or feed that are missing from the catalogue."""
    inputs = Inputs(spark, data)
    catalogue = inputs.catalogue()
    unknown_in_log, unknown_in_feed = (
        items.find_unknown_questions(events, catalogue).select(
            F.lit(source).alias("source"), "*"
        )
        for source, events in (("log", inputs.log()), ("feed", inputs.feed()))
    )
    return unknown_in_log.unionByName(unknown_in_feed)


def approx_users_per_item(
    spark: SparkSession, data: DataLocation, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute approximate distinct user counts per question, test part and tag."""
    inputs = Inputs(spark, data)
    return items.approx_user_counts(inputs.answers(), inputs.catalogue(), settings)


def leave_user_out_accuracy(
    spark: SparkSession, data: DataLocation, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute question accuracy excluding each user's own answers, avoiding target leakage without holdout users."""
    run = RunContext(spark, data, settings=settings)
    return priors.compute_leave_user_out_accuracy(
        run.answers, run.question_counts, settings
    ).drop(*items.COUNT_COLUMNS)


def prior_strength_sweep(
    spark: SparkSession,
    data: DataLocation,
    strengths: Sequence[int] = (1, 2, 5, 10, 20, 50, 100),
) -> DataFrame:
    """Compute the leave-one-user-out log loss for each smoothing strength."""
    run = RunContext(spark, data)
    return priors.sweep_prior_strengths(run.answers, run.question_counts, strengths)


def fit_beta_prior(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Fit a beta prior for question accuracy from the log, as an alternative to the configured prior."""
    return priors.fit_beta_prior(RunContext(spark, data).question_counts)


def fit_ability_and_ease(
    spark: SparkSession,
    data: DataLocation,
    penalty: float = 20.0,
    tolerance: float = 1e-5,
) -> DataFrame:
    """Estimate user accuracy adjusted for question difficulty, and question accuracy adjusted for user ability."""
    inputs = Inputs(spark, data)
    return ability.fit_ability_and_ease(
        inputs.answers(), inputs.catalogue(), penalty, tolerance
    )
