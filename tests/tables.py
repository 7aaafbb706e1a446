"""Helpers for building test input tables. All data, including the corrupted text, is synthetic."""

import random
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from answercast.columns import ELAPSED, EXPLAINED, LABEL, LABEL_LIST
from answercast.operators.tables import create_local_table
from answercast.sources import files, schemas

GUEST_USER_ID = 5_000_000_001


def table(
    spark: SparkSession, schema: str | StructType, rows: Iterable[tuple]
) -> DataFrame:
    return create_local_table(
        spark, rows, StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted by the first column."""
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()),
        key=lambda row: row[0],
    )


def make_feed_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a feed for question 1 from (row_id, group_num, user_id, content_type_id, label list) tuples."""
    events = (
        (row_id, group_num, 1000, user_id, 1, content_type_id, 0, 10.0, True, labels)
        for row_id, group_num, user_id, content_type_id, labels in rows
    )
    return table(spark, schemas.FEED_SCHEMA, events)


@contextmanager
def session_options(
    spark: SparkSession, options: Mapping[str, object]
) -> Iterator[None]:
    for name, value in options.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name in options:
            spark.conf.unset(name)


@contextmanager
def stopping_before_move(path_substring: str = "", spared: int = 0) -> Iterator[None]:
    """Raise InterruptedError before moving a path containing `path_substring`, allowing the first `spared` matches."""
    original_move, match_counter = files.move, count()

    def move_or_raise(spark: SparkSession, source: str, target: str) -> None:
        if path_substring in source and next(match_counter) >= spared:
            raise InterruptedError
        original_move(spark, source, target)

    with mock.patch.object(files, "move", move_or_raise):
        yield


def write_edge_case_tables(output_dir: Path) -> str:
    """Write six small Parquet tables with a high proportion of edge-case rows and return the directory path."""
    rng = random.Random(5)
    log_rows = _make_log_rows(rng)
    tables = {
        "interactions": (log_rows, schemas.LOG_SCHEMA),
        "questions": (_make_question_rows(), schemas.CATALOGUE_SCHEMA),
        "scoring_events": (_make_feed_rows(rng), schemas.FEED_SCHEMA),
        "user_summaries": (
            [
                _make_user_state_row(rng, user_id)
                for user_id in (GUEST_USER_ID, -3, 1, 2, 4, 7, 99)
            ],
            None,
        ),
        "log_uploads": (_make_upload_rows(rng, log_rows), schemas.UPLOADS_SCHEMA),
        "model_nodes": (_make_model_nodes(rng), schemas.MODEL_NODES_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, schema and to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _make_event(rng: random.Random) -> dict:
    """Generate an event. About half belong to the guest user, timestamps often tie, and some questions are uncatalogued."""
    is_lecture = rng.random() < 0.1
    return {
        "timestamp_ms": rng.randrange(40) * 3_600_000,
        "user_id": GUEST_USER_ID if rng.random() < 0.5 else rng.randrange(-3, 12),
        "content_id": rng.randrange(11),
        "content_type_id": rng.choice([1, 2]) if is_lecture else 0,
        "task_container_id": rng.randrange(5),
        "user_answer": -1 if is_lecture else 2,
        LABEL: -1 if is_lecture else int(rng.random() < 0.6),
        ELAPSED: rng.choice([None, 0.0, 1500.5, 20_000.0, 31_000.0]),
        EXPLAINED: rng.choice([None, 0.0, 1.0, 1.0]),
    }


def _make_log_rows(rng: random.Random) -> list[dict]:
    events = [{**_make_event(rng), "row_id": 3 * i} for i in range(400)]
    single_lecture = {
        **events[0],
        "row_id": 2**40,
        "user_id": 50,
        "content_type_id": 1,
        LABEL: -1,
    }
    single_answer = {
        **events[0],
        "row_id": -1,
        "user_id": 51,
        "content_type_id": 0,
        "content_id": 10,
        LABEL: 1,
    }
    duplicate = next(
        event
        for event in events
        if event["user_id"] == GUEST_USER_ID and event["content_type_id"] == 0
    )
    return [*events, single_lecture, single_answer, *events[:10], *[duplicate] * 200]


def _make_question_rows() -> list[dict]:
    tags = ["1 2", None, "", "0", "2 2", "1  3", "3 ", "01 1", "é É e", "2 3 4"]
    questions = [
        {"question_id": key, "part_num": key % 4 or None, "tags": text}
        for key, text in enumerate(tags)
    ]
    return [*questions, {"question_id": 2**33, "part_num": 7, "tags": "unused 1"}]


def _make_feed_rows(rng: random.Random) -> list[dict]:
    edge_case_formatters = {
        3: lambda labels: None,
        5: lambda labels: "[]",
        7: lambda labels: str(labels)[:-1],
        9: lambda labels: str([*labels, 1]),
        11: lambda labels: str([2] * len(labels)),
        13: lambda labels: str([float(label) for label in labels]),
        15: lambda labels: " \t"
        + str(labels).replace(", ", " ,\n").replace("-1", "99999999999")
        + "\r\n",
    }
    feed_rows, labels = [], [1, 0]
    for group in range(24):
        events = [
            _make_event(rng) for _ in range(120 if group == 17 else rng.randint(1, 12))
        ]
        for position, event in enumerate(events):
            label_text = (
                edge_case_formatters.get(group, str)(labels)
                if position == 0
                else rng.choice([None, None, None, "[1]"])
            )
            feed_rows.append(
                {
                    **event,
                    # Row IDs define the order within a group but need not increase across groups.
                    "row_id": position * 100 + (24 - group),
                    "group_num": group**3 - 8,
                    "timestamp_ms": (
                        None if rng.random() < 0.1 else event["timestamp_ms"]
                    ),
                    EXPLAINED: (
                        None if event[EXPLAINED] is None else bool(event[EXPLAINED])
                    ),
                    LABEL_LIST: label_text,
                }
            )
        labels = [event[LABEL] for event in events]
    return feed_rows


def _make_user_state_row(rng: random.Random, user_id: int) -> dict:
    num_answers = rng.choice([1, 3, 15, 16, 400])

    def sample_history(*values: float) -> str:
        return str(rng.choices(values, k=min(num_answers, 15)))

    values = (
        user_id,
        num_answers,
        num_answers // 2,
        sample_history(0, 1),
        num_answers * 0.6,
        sample_history(0.25, 0.5, 1e-05, 0.75, float("nan")),
    )
    values += (
        num_answers * 9000.0,
        sample_history(0.0, 12_000.0),
        num_answers * 0.5,
        sample_history(0.0, 1.0),
    )
    return dict(zip(schemas.USER_STATE_SCHEMA.names, values, strict=True))


def _make_upload_rows(rng: random.Random, log_rows: list[dict]) -> list[dict]:
    valid_formatters = [str, str, str, "{}\r".format, " {} ".format, str.upper]
    formatters = [*valid_formatters, "{},x".format, lambda line: line[:9], "+{}".format]
    upload_rows, line_ids = [], count(1, 7)
    for file_name, num_rows in ("a.csv", 60), ("A.csv", 40), ("header only.csv", 0):
        csv_lines = ["1,0,1,1,0,0,0,1,,"]
        for _ in range(num_rows):
            event = {
                **_make_event(rng),
                "row_id": rng.choice(
                    [rng.choice(log_rows)["row_id"], 7, 2**41 + len(csv_lines)]
                ),
            }
            values = (event[column] for column in schemas.LOG_SCHEMA.names)
            fields = (
                rng.choice(["", "nan"]) if value is None else value for value in values
            )
            csv_lines.append(rng.choice(formatters)(",".join(map(str, fields))))
        for line_no, text in enumerate(csv_lines, start=1):
            upload_rows.append(
                {
                    "line_id": next(line_ids),
                    "file_name": file_name,
                    "line_no": line_no,
                    "line_text": text,
                }
            )
    return upload_rows


def _make_model_nodes(rng: random.Random) -> list[dict]:
    split_thresholds = {
        "question_accuracy": 0.5701,
        "answered": 15.0,
        "trend_accuracy": 0.0123,
        "recent_avg_score": 1.0171,
        ELAPSED: 1600.0,
    }
    nodes, node_ids = [], count(1)

    def build_subtree(model: str, iteration: int, depth: int) -> int:
        node = {
            "node_id": next(node_ids),
            "model": model,
            "iteration": iteration,
            "is_root": depth == 0,
        }
        nodes.append(node)
        if depth == 3 or rng.random() < 0.25:
            node["leaf_value"] = rng.choice([-1, 1]) * rng.randint(1, 64) / 256
        else:
            node["feature_name"], node["threshold"] = rng.choice(
                list(split_thresholds.items())
            )
            node["left_id"], node["right_id"] = children = [
                build_subtree(model, iteration, depth + 1) for _ in range(2)
            ]
            node["missing_id"] = rng.choice(children) if model == "challenger" else None
            node["gain"] = rng.uniform(1, 9)
        return node["node_id"]

    for model, num_trees in ("primary", 60), ("challenger", 5):
        for iteration in range(1, num_trees + 1):
            build_subtree(model, iteration, 0)
    return nodes
