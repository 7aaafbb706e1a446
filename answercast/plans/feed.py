"""Jobs that process the feed and its delayed labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answercast.columns import LABEL
from answercast.operators import feed, replay
from answercast.operators.upserts import apply_feed_incrementally
from answercast.plans.run import RunContext
from answercast.sources.inputs import ANSWER_COLUMNS, DataLocation
from answercast.sources.stored import Append, TableChanges


def align_delayed_labels(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Match feed questions to their delayed labels. Invalid label lists are reported in `label_problems.csv`."""
    run = RunContext(spark, data, output)
    run.report_label_problems()
    return run.feed.labelled.select(
        "row_id", "group_num", "user_id", "content_id", LABEL, "label_group_num"
    )


def feed_group_audit(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the label validation status of each feed group."""
    return RunContext(spark, data).feed.groups


def returning_and_new_users(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Flag each group's users as returning (with state available for scoring) or cold-start."""
    run = RunContext(spark, data)
    return feed.flag_returning_users(run.feed, run.inputs.user_state())


def append_feedback_to_log(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Append the feed's labelled questions to the stored answers for the next training run.

    The first run on an `output` directory seeds the table with the log's answers. Reruns never append a label twice.
    """
    run = RunContext(spark, data, output)

    def append_answers(source: str, df: DataFrame) -> TableChanges:
        return {
            "answers": Append(df.select(F.lit(source).alias("source"), *ANSWER_COLUMNS))
        }

    run.tables.apply_once("first-answers", lambda: append_answers("log", run.answers))
    apply_feed_incrementally(
        run.tables,
        run.inputs.feed(),
        lambda aligned_feed: append_answers("feed", aligned_feed.labelled),
    )
    return run.tables.read("answers")


def build_replay_feed(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    bundles_per_group: int = 25,
) -> DataFrame:
    """Convert the full log into a feed to backtest scoring against known labels. Writes the `feed` table."""
    run = RunContext(spark, data, output)
    options = {"bundles_per_group": bundles_per_group}
    return run.outputs.table(
        "feed",
        lambda: replay.replay_feed(run.inputs.log(), bundles_per_group),
        options=options,
    )
