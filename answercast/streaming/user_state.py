"""User state in Spark's state store.

The input stream has one row per *visit*: all of one user's answers in one group, pre-aggregated into a partial
state. A shared account therefore produces a single state update per group, however many rows it has.

Each key costs several round trips between Python and the state store, and each field of a row is converted
separately. To reduce this overhead, each key is a *shard* of a few dozen users, states and visits are serialised
as lines of tab-separated JSON values, and a shard's input visits and results are each packed into a single field.
"""

import posixpath
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import TimerValues
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

from answercast.columns import LABEL
from answercast.operators.items import with_item_features
from answercast.operators.skew import skew_safe_join
from answercast.operators.state import build_state
from answercast.session import is_single_task_mode
from answercast.settings import Settings
from answercast.sources import files, schemas
from answercast.streaming.shards import (
    SNAPSHOTS,
    SOURCE,
    STATE,
    VISIT_KEYS,
    VISIT_LINE,
    Histories,
    join_lines,
    unpack,
)

STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only the keys that each batch changed, rather than the RocksDB files.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_STATE_VARIABLE_NAME = "user_state"
_USERS_PER_SHARD, _MIN_SHARDS = 64, 1024
_SHARD_SCHEMA = schemas.schema(lines=schemas.STRING)
_SNAPSHOTS_SCHEMA = schemas.schema(snapshots=BinaryType())

VISITS_SCHEMA = StructType(
    [*VISIT_KEYS, *schemas.schema(is_labelled=schemas.BOOLEAN), *STATE]
)


def build_visits(
    questions: DataFrame, items: DataFrame, label: str, settings: Settings
) -> DataFrame:
    """Aggregate aligned feed questions to `VISITS_SCHEMA`. State columns are meaningless for unlabelled visits."""
    enriched_df = with_item_features(questions, items, "question_accuracy").withColumn(
        "is_labelled", F.isnotnull(LABEL)
    )
    visits = build_state(
        enriched_df, ["row_id"], settings, keys=["user_id", "group_num", "is_labelled"]
    )
    return visits.withColumn(SOURCE, F.lit(label)).select(*VISITS_SCHEMA.names)


def choose_num_shards(num_users: int) -> int:
    """Choose a state store's shard count from its initial user count. The shard count must not change afterwards."""
    return max(num_users // _USERS_PER_SHARD, _MIN_SHARDS)


def cluster_by_shard(df: DataFrame, num_shards: int) -> DataFrame:
    """Cluster visits by shard so that the stream can pack them together. This only affects performance."""
    shard = _shard(num_shards)
    return (
        df if is_single_task_mode() else df.repartition(shard)
    ).sortWithinPartitions(shard)


def stream_state_snapshots(
    stream: DataFrame, initial_state: DataFrame, settings: Settings, num_shards: int
) -> DataFrame:
    """Emit each visit's keys and the user's state before that visit, starting from `initial_state`."""
    return _apply_stateful_processor(
        stream,
        initial_state,
        num_shards,
        _make_stateful_processor(settings.recent_window, at_each_visit=True),
    )


def stream_state_updates(
    stream: DataFrame, initial_state: DataFrame, settings: Settings, num_shards: int
) -> DataFrame:
    """Emit the new state of the users updated by each micro-batch of visits."""
    updates = _apply_stateful_processor(
        stream,
        initial_state,
        num_shards,
        _make_stateful_processor(settings.recent_window, at_each_visit=False),
    )
    return updates.select(*schemas.USER_STATE_SCHEMA.names)


def join_state_snapshots(questions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join each question to its visit's row from `stream_state_snapshots`, spreading skewed visits across tasks."""
    states = snapshots.select(_visit_key_struct(), "*").drop(*VISIT_KEYS.names)
    return skew_safe_join(
        questions.select("*", _visit_key_struct()), states, "visit", "inner"
    ).drop("visit")


def read_state_store(spark: SparkSession, checkpoint: str) -> DataFrame | None:
    """Return every user's state as of the query's last committed batch, or None if there are no commits."""
    if not files.children(spark, posixpath.join(checkpoint, "commits")):
        return None
    store = (
        spark.read.format("statestore")
        .option("stateVarName", _STATE_VARIABLE_NAME)
        .load(checkpoint)
    )
    lines = store.select(F.explode(F.split("value.lines", "\n")).alias("line"))

    def parse_field(index: int, field: StructField) -> Column:
        text = F.nullif(F.split("line", "\t")[index], F.lit("null"))
        data_type = field.dataType
        return (
            F.from_json(text, data_type)
            if isinstance(data_type, ArrayType)
            else text.cast(data_type)
        ).alias(field.name)

    return lines.select(
        *(
            parse_field(*indexed_field)
            for indexed_field in enumerate(schemas.USER_STATE_SCHEMA)
        )
    )


def _shard(num_shards: int) -> Column:
    return F.pmod(F.xxhash64(F.col("user_id").cast("bigint")), num_shards).cast("int")


def _visit_key_struct() -> Column:
    return F.struct(*VISIT_KEYS.names).alias("visit")


def _serialise_fields(fields: Iterable[StructField]) -> Column:
    """Serialise fields as tab-separated JSON values. Doubles keep enough digits to round-trip losslessly."""

    def serialise_field(field: StructField) -> Column:
        if not isinstance(field.dataType, ArrayType):
            return F.col(field.name).cast(field.dataType).cast("string")
        return F.concat(
            F.lit("["),
            F.array_join(F.col(field.name).cast("array<string>"), ",", "null"),
            F.lit("]"),
        )

    return F.concat_ws(
        "\t", *(F.coalesce(serialise_field(field), F.lit("null")) for field in fields)
    )


def _apply_stateful_processor(
    stream: DataFrame,
    initial_state: DataFrame,
    num_shards: int,
    processor: StatefulProcessor,
) -> DataFrame:
    """Run `processor` per shard. Event times are relative to each user, so there is no watermark or state expiry."""
    shard = _shard(num_shards).alias("shard")
    lines = F.array_join(
        F.collect_list(_serialise_fields(schemas.USER_STATE_SCHEMA)), "\n"
    ).alias("lines")
    grouped_state = initial_state.groupBy(shard).agg(lines).groupBy("shard")
    visit_lines = stream.select(shard, _serialise_fields(VISIT_LINE).alias("lines"))
    grouped_visits = visit_lines.mapInArrow(
        join_lines, visit_lines.schema.toNullable()
    ).groupBy("shard")
    return grouped_visits.transformWithState(
        processor, _SNAPSHOTS_SCHEMA, "Append", "None", grouped_state
    ).mapInArrow(unpack, SNAPSHOTS)


def _make_stateful_processor(
    window_size: int, at_each_visit: bool
) -> StatefulProcessor:
    """Create the processor. Its class is local so it is pickled by value and executors do not need this package."""

    class UserStateProcessor(StatefulProcessor):
        def init(self, handle: StatefulProcessorHandle) -> None:
            self._shard = handle.getValueState(_STATE_VARIABLE_NAME, _SHARD_SCHEMA)

        def handleInitialState(
            self, key: tuple, initialState: Row, timerValues: TimerValues
        ) -> None:
            self._shard.update((initialState.lines,))

        def handleInputRows(
            self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
        ) -> Iterator[Row]:
            if not (
                visit_lines := [
                    line for *_, lines in rows for line in lines.split("\n")
                ]
            ):
                return
            (lines,) = self._shard.get() or ("",)
            state_by_user = dict(line.split("\t", 1) for line in lines.splitlines())
            histories = Histories(state_by_user, visit_lines, window_size)
            if updates := histories.changed_states():
                self._shard.update(
                    ("\n".join(map("\t".join, (state_by_user | updates).items())),)
                )
            for payload in (
                histories.before_each_visit()
                if at_each_visit
                else histories.after_last_visit()
            ):
                yield Row(snapshots=payload)

    return UserStateProcessor()
