"""Streaming jobs over the labelled log and its delivered files. Rows may be out of order and arbitrarily late."""

from functools import partial

from pyspark.sql import DataFrame

from answercast.columns import LOG_ORDER
from answercast.functions.formulas import is_question
from answercast.operators import items, state
from answercast.operators.upserts import open_log_table, upsert_lines
from answercast.sources import schemas
from answercast.sources.scratch import materialize
from answercast.sources.stored import BucketedTable, TableChanges, Overwrite
from answercast.streaming.job import StreamJob


class IngestStream(StreamJob):
    """Ingests log files on arrival, upserting one row per event and routing invalid lines to `quarantine`."""

    schema = schemas.UPLOADS_SCHEMA

    def process(self, batch: DataFrame, label: str) -> TableChanges:
        return upsert_lines(open_log_table(self.run.tables), batch)

    def result(self) -> DataFrame | None:
        return open_log_table(self.run.tables).read()


class ItemFeatureStream(StreamJob):
    """Keeps the question feature table up to date. Spark's state store holds two counts per question."""

    schema = schemas.LOG_SCHEMA
    output_mode = "complete"

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return items.count_answers(stream.filter(is_question()), "content_id")

    def process(self, batch: DataFrame, label: str) -> TableChanges:
        item_counts = items.join_catalogue_counts(
            self.run.inputs.catalogue(), batch, self.run.settings
        )
        return {
            "item_features": Overwrite(
                items.item_features(item_counts, self.run.settings)
            )
        }

    def result(self) -> DataFrame | None:
        return self.run.tables.read("item_features")


class LogStateStream(StreamJob):
    """Builds user state from the log. Recent answers retain their timestamps so late arrivals merge in order."""

    schema = schemas.LOG_SCHEMA
    needs = ("item_features",)

    def process(self, batch: DataFrame, label: str) -> TableChanges:
        answers = items.with_item_features(
            batch.filter(is_question()), self.run.item_features, "question_accuracy"
        )
        summaries = materialize(
            state.summarise_answers(answers, ["user_id"], LOG_ORDER, self.run.settings)
        )
        return self._summaries.merge(
            summaries, partial(state.combine_summaries, settings=self.run.settings)
        )

    def result(self) -> DataFrame | None:
        summaries = self._summaries.read()
        return None if summaries is None else state.summary_to_state(summaries)

    @property
    def _summaries(self) -> BucketedTable:
        return BucketedTable(self.run.tables, "summaries", "user_id")
