"""Accuracy statistics per question, test section and skill tag.

The log is first aggregated to two counts per question. Everything else is derived from those
counts, so it scales with the catalogue size and can be updated incrementally without rescanning the log.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answercast.columns import QUESTION_FEATURES, LABEL, require_columns
from answercast.functions.formulas import is_question, smoothed_accuracy
from answercast.operators.skew import skew_safe_join
from answercast.settings import DEFAULT_SETTINGS, Settings

COUNT_COLUMNS = ("answered", LABEL)

_AGGREGATION_LEVELS = ("part", "min_tag", "avg_tag", "max_tag")
_SKETCH_BITS = 12


def count_answers(answers: DataFrame, *keys: str) -> DataFrame:
    """Count total answers (`answered`) and correct answers (`answered_correctly`) per key."""
    return answers.groupBy(*keys).agg(
        F.count("*").alias("answered"), F.sum(LABEL).alias(LABEL)
    )


def fill_catalogue_defaults(
    catalogue: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fill missing sections with 0, and missing or empty tags with the placeholder tag."""
    return catalogue.select(
        "content_id",
        F.coalesce("part_num", F.lit(0)).alias("part_num"),
        F.coalesce(
            F.nullif(F.col("tags"), F.lit("")), F.lit(settings.missing_tag)
        ).alias("tags"),
    )


def join_catalogue_counts(
    catalogue: DataFrame, counts: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Left-join answer counts onto the catalogue, defaulting to 0 for unanswered questions."""
    joined = fill_catalogue_defaults(catalogue, settings).join(
        counts.select("content_id", *COUNT_COLUMNS), "content_id", "left"
    )
    return joined.fillna(0, list(COUNT_COLUMNS))


def question_counts(
    answers: DataFrame, catalogue: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the answers to each catalogue question, ignoring questions that are not in the catalogue."""
    return join_catalogue_counts(
        catalogue, count_answers(answers, "content_id"), settings
    )


def add_answer_counts(
    questions: DataFrame, answers: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add new answers to existing question counts, such as those in a saved feature table."""
    combined_counts = questions.select("content_id", *COUNT_COLUMNS).unionByName(
        count_answers(answers, "content_id")
    )
    return join_catalogue_counts(
        questions, _aggregate_counts(combined_counts, "content_id"), settings
    )


def question_accuracy(
    questions: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each question's smoothed accuracy from its counts."""
    return questions.select(
        "content_id", *COUNT_COLUMNS, _accuracy(settings).alias("question_accuracy")
    )


def compute_part_accuracy(
    questions: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute accuracy per section. Counts are summed first, then smoothed once."""
    return _aggregate_counts(questions, "part_num").withColumn(
        "part_accuracy", _accuracy(settings)
    )


def explode_tags(questions: DataFrame) -> DataFrame:
    """Return one row per question and tag occurrence, keeping empty and duplicate tags."""
    exploded = questions.select(
        "*", F.posexplode(_split_tags()).alias("tag_position", "tag")
    )
    return exploded.withColumn("tag_position", F.col("tag_position") + 1).drop("tags")


def compute_tag_accuracy(
    questions: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute accuracy per tag. A question's answers are counted once for each occurrence of the tag."""
    return (
        _aggregate_counts(explode_tags(questions), "tag")
        .drop("question_count")
        .withColumn("tag_accuracy", _accuracy(settings))
    )


def question_tag_accuracy(
    questions: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each question's tags with their position and accuracy."""
    question_tags = explode_tags(questions.select("content_id", "tags"))
    joined = question_tags.join(compute_tag_accuracy(questions, settings), "tag")
    return joined.select("content_id", "tag_position", "tag", "tag_accuracy")


def item_features(
    questions: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the question feature table from counts, comparing question accuracy with section and tag accuracy."""
    question_groups = questions.select("*", F.inline(_question_group_keys()))
    group_accuracy = _aggregate_counts(question_groups, "kind", "name").select(
        "kind", "name", _accuracy(settings).alias("accuracy")
    )
    part_accuracy, tag_accuracy = (
        F.when(F.col("kind") == kind, F.col("accuracy")) for kind in ("part", "tag")
    )
    features = (
        question_groups.join(group_accuracy, ["kind", "name"])
        .groupBy(*questions.columns)
        .agg(
            _accuracy(settings).alias("question_accuracy"),
            F.max(part_accuracy).alias("part_accuracy"),
            F.min(tag_accuracy).alias("min_tag_accuracy"),
            F.avg(tag_accuracy).alias("avg_tag_accuracy"),
            F.max(tag_accuracy).alias("max_tag_accuracy"),
            F.count(tag_accuracy).cast("int").alias("tag_count"),
        )
    )
    question_accuracy_col = F.col("question_accuracy")
    return features.withColumns(
        {
            f"diff_question_{level}": question_accuracy_col - F.col(f"{level}_accuracy")
            for level in _AGGREGATION_LEVELS
        }
    )


def with_item_features(
    events: DataFrame, items: DataFrame, *feature_names: str
) -> DataFrame:
    """Join the given question features (all ten by default) onto events. Unknown questions get nulls."""
    feature_names = feature_names or QUESTION_FEATURES
    require_columns(items, ["content_id", *feature_names], "the question feature table")
    return skew_safe_join(events, items, "content_id", columns=feature_names)


def find_unknown_questions(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return questions that appear in events but not in the catalogue, with their row and user counts."""
    catalogue_ids = catalogue.select("content_id", F.lit(True).alias("is_listed"))
    unmatched_events = skew_safe_join(
        events.filter(is_question()), catalogue_ids, "content_id"
    ).filter(F.isnull("is_listed"))
    return unmatched_events.groupBy("content_id").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.min("row_id").alias("first_row_id"),
    )


def approx_user_counts(
    answers: DataFrame, catalogue: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the number of distinct users per question, section and tag.

    Per-question theta sketches are merged into sections and tags, which avoids exploding the log by tag.
    Counts are exact up to 4,096 users and have a standard error of 1.6% above that.
    """
    sketches = answers.groupBy("content_id").agg(
        F.theta_sketch_agg("user_id", F.lit(_SKETCH_BITS)).alias("users")
    )
    group_keys = F.array_append(
        F.array_distinct(_question_group_keys()),
        _group_key_struct("question", F.col("content_id")),
    )
    group_sketches = (
        fill_catalogue_defaults(catalogue, settings)
        .join(sketches, "content_id")
        .select(F.inline(group_keys), "users")
    )
    user_count = F.theta_sketch_estimate(
        F.theta_union_agg("users", F.lit(_SKETCH_BITS))
    )
    return group_sketches.groupBy("kind", "name").agg(user_count.alias("user_count"))


def _question_group_keys() -> Column:
    """Return an array of (`kind`, `name`) grouping keys: one per tag occurrence and one for the section."""
    tag_keys = F.transform(_split_tags(), lambda tag: _group_key_struct("tag", tag))
    return F.array_append(tag_keys, _group_key_struct("part", F.col("part_num")))


def _group_key_struct(kind: str, name: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), name.cast("string").alias("name"))


def _split_tags() -> Column:
    return F.split("tags", " ")


def _aggregate_counts(counts: DataFrame, *keys: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in COUNT_COLUMNS)
    return counts.groupBy(*keys).agg(F.count("*").alias("question_count"), *sums)


def _accuracy(settings: Settings) -> Column:
    return smoothed_accuracy(F.col(LABEL), F.col("answered"), settings)
