"""Inputs, outputs and shared intermediate results for a single job run."""

from dataclasses import asdict
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from answercast.columns import FEED_ORDER, LABEL
from answercast.operators import history, items, scoring, state
from answercast.operators.feed import AlignedFeed, align_labels
from answercast.operators.trees import TreeModel, load_model, load_models
from answercast.operators.upserts import LABEL_PROBLEMS, upsert_state
from answercast.session import run_concurrently
from answercast.settings import (
    DEFAULT_SETTINGS,
    MODEL_NAMES,
    PRIMARY_PARAMS,
    BoostingParams,
    Settings,
)
from answercast.sources import files
from answercast.sources.inputs import DataLocation, Inputs
from answercast.sources.outputs import PROVENANCE_FILE, STORED_TABLES_DIR, Outputs
from answercast.sources.provenance import Provenance
from answercast.sources.scratch import materialize
from answercast.sources.stored import BucketedTable, TableChanges, TableStore


class RunContext:
    """Context for a job run. Properties are computed lazily and cached for the rest of the run."""

    def __init__(
        self,
        spark: SparkSession,
        data: DataLocation,
        output: str | None = None,
        settings: Settings = DEFAULT_SETTINGS,
        outlasts_inputs: bool = False,
    ):
        """Set `outlasts_inputs` to reuse the outputs saved by the first run even if the inputs change."""
        self.spark = spark
        self.inputs = Inputs(spark, data)
        self.settings = settings
        self._has_output = bool(output)
        run_metadata = asdict(settings) | {"the kind of run": type(self).__name__}
        self.outputs = Outputs(
            spark,
            output,
            Provenance(run_metadata, None if outlasts_inputs else self.inputs),
        )

    @cached_property
    def tables(self) -> TableStore:
        """Tables updated across runs. Later runs may use new inputs but must use the same settings."""
        tables = TableStore(self.spark, self.outputs.path(STORED_TABLES_DIR))
        provenance = Provenance(asdict(self.settings))
        if saved_provenance := files.read_json(
            self.spark, tables.path(PROVENANCE_FILE)
        ):
            provenance.check(tables.folder, saved_provenance, {})
        else:
            with files.publishing(
                self.spark, tables.path(PROVENANCE_FILE)
            ) as staging_path:
                files.write_json(self.spark, staging_path, provenance.describe({}))
        return tables

    def saved_state(self) -> DataFrame:
        """Load the input user state, which must have been built with this run's `recent_window`."""
        return self.inputs.user_state(self.settings.recent_window)

    def model_nodes(self) -> DataFrame:
        """Load the input model nodes, rejecting models trained with a different `recent_window`."""
        return self.inputs.model_nodes(self.settings.recent_window)

    @cached_property
    def answers(self) -> DataFrame:
        """Answer events from the log."""
        return self.inputs.answers()

    @cached_property
    def question_counts(self) -> DataFrame:
        """The catalogue with per-question answer counts from the log."""
        return items.question_counts(
            self.answers, self.inputs.catalogue(), self.settings
        )

    @cached_property
    def item_features(self) -> DataFrame:
        """The input question feature table if provided, otherwise one computed from the log and saved."""
        return (
            self.inputs.item_features()
            if self.inputs.locations.item_features
            else self.save_item_features()
        )

    @cached_property
    def question_accuracy(self) -> DataFrame:
        """A lighter alternative to `item_features` for jobs that only need per-question accuracy."""
        if self.inputs.locations.item_features:
            return self.inputs.item_features()
        return materialize(items.question_accuracy(self.question_counts, self.settings))

    @cached_property
    def rated_answers(self) -> DataFrame:
        """Answers from the log, enriched with `question_accuracy`."""
        return items.with_item_features(
            self.answers, self.question_accuracy, "question_accuracy"
        )

    @cached_property
    def training_matrix(self) -> DataFrame:
        """The features and label for every answer in the log."""
        return history.build_training_features(
            self.answers, self.item_features, self.settings
        )

    @cached_property
    def feed(self) -> AlignedFeed:
        """The feed with labels aligned to their events."""
        return align_labels(self.inputs.feed())

    @cached_property
    def rated_feed_answers(self) -> DataFrame:
        """Labelled questions from the feed, enriched with `question_accuracy`."""
        return scoring.rated_answers(
            *run_concurrently(
                self.spark, lambda: self.feed, lambda: self.question_accuracy
            )
        )

    @cached_property
    def scoring_matrix(self) -> DataFrame:
        """The user state, features and delayed label (if any) for every question in the feed."""
        scoring_inputs = run_concurrently(
            self.spark, lambda: self.feed, self.saved_state, lambda: self.item_features
        )
        return scoring.build_scoring_features(*scoring_inputs, self.settings)

    @cached_property
    def labelled_cases(self) -> DataFrame:
        """The rows of `scoring_matrix` with a non-null label."""
        return self.scoring_matrix.dropna(subset=[LABEL])

    @cached_property
    def primary_model(self) -> TreeModel:
        """The saved model used to score the feed."""
        return load_model(self.model_nodes(), PRIMARY_PARAMS.name)

    @cached_property
    def both_models(self) -> dict[str, TreeModel]:
        """The saved primary and challenger models, keyed by name."""
        return load_models(self.model_nodes(), MODEL_NAMES)

    @cached_property
    def stored_state(self) -> BucketedTable:
        """The bucketed `user_state` table, initialized from the saved state."""
        table = BucketedTable(self.tables, "user_state", "user_id")
        self.tables.apply_once("saved-state", lambda: table.create(self.saved_state()))
        return table

    def add_labels_to_state(
        self, feed: AlignedFeed, question_accuracy: DataFrame
    ) -> TableChanges:
        """Return the table changes that upsert the feed's labelled answers into `stored_state`."""
        state_delta = state.build_state(
            scoring.rated_answers(feed, question_accuracy), FEED_ORDER, self.settings
        )
        return upsert_state(self.stored_state, state_delta, self.settings)

    def fitting_progress(self, params: BoostingParams) -> str | None:
        """Return the model's training checkpoint directory, or None if the run has no output folder."""
        if not self._has_output:
            return None
        return self.outputs.publish(
            f"progress/{params.name}",
            partial(files.make_folder, self.spark),
            asdict(params),
        )

    def save_item_features(self) -> DataFrame:
        """Write the features computed from `question_counts` and return the saved table."""
        return self.outputs.table(
            "item_features",
            lambda: items.item_features(self.question_counts, self.settings),
        )

    def report_label_problems(self) -> None:
        """Write a CSV report of groups with invalid label lists."""
        self.outputs.csv(LABEL_PROBLEMS, lambda: self.feed.problems)
