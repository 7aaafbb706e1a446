"""Serving jobs that score an incoming feed group or recommend practice questions for each user."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answercast.columns import (
    FEED_IDS,
    QUESTION_FEATURES,
    LABEL,
    PREDICTION_COLUMNS,
    PROBABILITY,
    require_columns,
)
from answercast.functions.formulas import is_question
from answercast.operators import items, practice, scoring, state
from answercast.operators.skew import (
    with_join_hint,
    fits_single_task,
    coalesce_if_single_task,
)
from answercast.operators.tables import create_local_table
from answercast.operators.upserts import (
    PENDING_GROUP_TABLE,
    apply_feed_incrementally,
    receiving,
)
from answercast.plans.run import RunContext
from answercast.session import run_concurrently, one_task
from answercast.settings import DEFAULT_SETTINGS, Settings
from answercast.sources import schemas
from answercast.sources.inputs import DataLocation
from answercast.sources.scratch import materialize
from answercast.sources.stored import Append, TableChanges

logger = logging.getLogger(__name__)

_OUTCOMES = "outcomes"
_PREDICTIONS = "predictions"
_TIMINGS_SCHEMA = schemas.schema(
    group_num=schemas.BIGINT, stage=schemas.STRING, seconds=schemas.DOUBLE
)


@dataclass(frozen=True)
class ScoredGroup:
    """Scoring response with `predictions` for the group's questions and per-stage durations in `seconds`.

    `outcomes` contains every event of the previous group, with its label if this group supplied one.
    """

    group_num: int
    predictions: DataFrame
    outcomes: DataFrame
    seconds: dict[str, float]


class GroupScorer:
    """Scores one group at a time against the user state stored in an `output` folder.

    Question features and the model are loaded once and reused. Each call reads and rewrites only the buckets
    containing its users. Pass the output folder of `apply_feedback` to resume from its state and pending group.
    """

    def __init__(
        self,
        spark: SparkSession,
        data: DataLocation,
        output: str | None = None,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        self.run = run = RunContext(spark, data, output, settings, outlasts_inputs=True)
        run_concurrently(
            spark,
            lambda: run.item_features.cache(),
            lambda: run.primary_model,
            lambda: run.stored_state,
        )

    def catch_up(self, feed: DataFrame) -> None:
        """Apply the labels from any number of groups without scoring them."""
        run = self.run
        apply_feed_incrementally(
            run.tables,
            feed,
            lambda aligned: run.add_labels_to_state(aligned, run.item_features),
        )

    def score(self, events: DataFrame) -> ScoredGroup:
        """Apply a complete group's label list to the pending group, then score the new group and mark it pending.

        Idempotent: a retry returns the original result and changes nothing, even after later groups. Any other
        stale group is rejected. Invalid label lists are reported in `label_problems`.
        """
        require_columns(events, schemas.FEED_SCHEMA.names, "the arriving group")
        tables, durations = self.run.tables, {}
        with _time_stage(durations, "read the group"):
            group, max_group, row_count = events.agg(
                F.min("group_num"), F.max("group_num"), F.count("*")
            ).first()
        if not row_count or group != max_group:
            raise ValueError("a request must hold exactly one group")
        labels_batch = f"labels-from-{group}"
        scores_batch = f"scores-of-{group}"
        with _time_stage(durations, "apply its labels"):
            tables.apply_once(labels_batch, partial(self._apply_labels, events, group))
        with _time_stage(durations, "score it"), one_task(
            fits_single_task(self.run.spark, row_count)
        ):
            tables.apply_once(scores_batch, partial(self._predict, group))
        logger.info(
            "Group %d took %s",
            group,
            ", ".join(
                f"{elapsed:.2f} s to {stage}" for stage, elapsed in durations.items()
            ),
        )
        return ScoredGroup(
            group,
            tables.read(_PREDICTIONS, [scores_batch]),
            tables.read(_OUTCOMES, [labels_batch]),
            durations,
        )

    def _apply_labels(self, events: DataFrame, group: int) -> TableChanges:
        with receiving(
            self.run.tables,
            events.select(*schemas.FEED_SCHEMA.names).to(schemas.FEED_SCHEMA),
        ) as batch:
            if batch.rejected is not None:
                raise ValueError(f"group {group} has already passed")
            labels = with_join_hint(batch.feed.labelled.select("row_id", LABEL))
            outcomes = coalesce_if_single_task(batch.waiting.select(*FEED_IDS)).join(
                labels, "row_id", "left"
            )
            state_changes = self.run.add_labels_to_state(
                batch.feed, self.run.item_features
            )
            return batch.bookkeeping | state_changes | {_OUTCOMES: Append(outcomes)}

    def _predict(self, group: int) -> TableChanges:
        """Score the pending group. Earlier groups are rejected because the state already includes their labels."""
        run = self.run
        pending = self.run.tables.read(PENDING_GROUP_TABLE)
        if pending.select("group_num").first()[0] != group:
            raise ValueError(f"group {group} has already passed")
        questions = coalesce_if_single_task(pending.filter(is_question()))
        with_state = state.attach_state(
            questions, materialize(run.stored_state.rows_for(questions))
        )
        features = scoring.add_model_inputs(with_state, run.item_features, run.settings)
        scored = features.withColumn(LABEL, run.primary_model.probability())
        return {_PREDICTIONS: Append(scored.select(*PREDICTION_COLUMNS))}


def score_next_group(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    group: int | str | None = None,
) -> DataFrame:
    """Score one feed group (the latest by default) using the stored user state.

    Earlier groups not yet applied to the `output` folder are processed first. Returns the previous group's events
    with their `label` and this group's events with their `probability`, all joined with the user's stored totals.
    Stage durations in seconds are appended to the stored `timings` table.
    """
    scorer = GroupScorer(spark, data, output, settings)
    run, group_col = scorer.run, F.col("group_num")
    feed = run.inputs.feed()
    min_group, max_group = feed.agg(F.min(group_col), F.max(group_col)).first()
    if max_group is None:
        events = feed.select(
            *FEED_IDS,
            F.lit(None).cast("int").alias("label"),
            F.lit(0.0).alias(PROBABILITY),
        )
    else:
        target_group = max_group if group is None else int(group)
        if min_group < target_group:
            scorer.catch_up(feed.filter(group_col < target_group))
        response = scorer.score(request := feed.filter(group_col == target_group))
        timings = create_local_table(
            spark,
            [(target_group, *timing) for timing in response.seconds.items()],
            _TIMINGS_SCHEMA,
        )
        run.tables.apply_once(
            f"timings-of-{target_group}",
            lambda: {"timings": Append(timings.coalesce(1))},
        )
        probabilities = response.predictions.select(
            "row_id", F.col(LABEL).alias(PROBABILITY)
        )
        scored = request.select(*FEED_IDS).join(probabilities, "row_id", "left")
        events = response.outcomes.withColumnRenamed(LABEL, "label").unionByName(
            scored, allowMissingColumns=True
        )
    with_state = state.attach_state(
        events, materialize(run.stored_state.rows_for(events))
    )
    return with_state.select(*events.columns, "answered", "correct", "correct_baseline")


def plan_next_practice(
    spark: SparkSession,
    data: DataLocation,
    settings: Settings = DEFAULT_SETTINGS,
    target: float = 0.5,
) -> DataFrame:
    """Return the expected accuracy and a recommended practice question for each user and test part.

    The saved primary model scores every catalogue question as if it followed the user's latest answer. The
    recommendation is the unanswered question whose predicted probability is closest to `target`.
    """
    run = RunContext(spark, data, settings=settings)
    features, model = run_concurrently(
        spark, lambda: run.item_features, lambda: run.primary_model
    )
    users = practice.get_latest_user_features(
        items.with_item_features(run.answers, features, "question_accuracy"), settings
    )
    catalogue = items.fill_catalogue_defaults(run.inputs.catalogue(), settings)
    questions = catalogue.join(
        features.select("content_id", *QUESTION_FEATURES), "content_id", "left"
    )
    return practice.recommend_practice_questions(users, questions, model, target)


@contextmanager
def _time_stage(durations: dict[str, float], stage: str) -> Iterator[None]:
    start_time = time.monotonic()
    yield
    durations[stage] = time.monotonic() - start_time
