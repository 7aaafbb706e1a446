"""Tests that check reports against hand-computed results on small synthetic tables."""

from math import log, sqrt

import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from answercast.plans import (
    evaluation,
    feed,
    history,
    ingest,
    items,
    profiles,
    serving,
    users,
)
from answercast.sources import schemas

# (row ID, timestamp, user, question, content type, label). Question 9 is not in the catalogue; row 6 is duplicated.
EVENTS = [
    (1, 0, 1, 1, 0, 1),
    (2, 50, 1, 1, 0, 1),
    (3, 50, 1, 2, 0, 0),
    (4, 70, 2, 1, 0, 0),
    (5, 40, 2, 9, 1, -1),
    (6, 10, 2, 9, 0, 1),
    (6, 10, 2, 9, 0, 1),
    (7, 90, 1, 9, 0, 0),
]
# (row ID, group, user, question, content type, prior group labels). Group 2 has too few labels; group 5 has none yet.
FEED = [
    (1, 1, 1, 1, 0, "[]"),
    (2, 1, 2, 1, 0, None),
    (3, 1, 3, 8, 1, None),
    (4, 2, 3, 8, 0, "[1, 0, -1]"),
    (5, 2, 2, 1, 0, None),
    (6, 4, 2, 1, 0, "[1]"),
    (7, 4, 3, 2, 0, None),
    (8, 4, 3, 8, 0, None),
    (9, 5, 3, 1, 0, "[0, 1, 0]"),
]
UPLOAD_LINES = [
    ("a", "header"),
    ("a", "1,0,1,1,0,0,0,1,,"),
    ("a", ""),
    ("a", "2,0,1,1,0,0,0,7,,"),
    ("b", "header"),
    ("b", "1,0,1,1,0,0,0,0,,"),
    ("b", "2,0,1,1,0,0,0,1,,"),
    ("b", "a,b,c,d,e,f,g,h,i,j"),
    ("c", "header"),
]
# The primary model predicts 2/3 for a user with more than one answer, and 1/3 otherwise.
MODEL_NODES = [
    (1, "primary", 1, True, "answered", 1.0, 2, 3, None, 5.0, None),
    (2, "primary", 1, False, None, None, None, None, None, None, -log(2)),
    (3, "primary", 1, False, None, None, None, None, None, None, log(2)),
    (4, "challenger", 1, True, "answered", 1.0, 5, 6, None, 4.0, None),
    (5, "challenger", 1, False, "answered", 0.0, None, None, None, 2.0, None),
    (6, "challenger", 1, False, "tag_count", 1.0, None, None, None, 1.0, None),
]

# (job, filter applied to its result, expected rows)
EXPECTED_RESULTS = [
    (
        history.bundle_safe_accuracy,
        "user_id = 1",
        [
            (1, 1, 1, 0, -99, -99, -99),
            (1, 2, 2, 1, 1, 1, -99),
            (1, 3, 3, 1, 1, 1, -99),
            (1, 4, 7, 3, 2 / 3, 2 / 3, -99),
        ],
    ),
    (ingest.log_order_audit, "true", [(1, 4, 0, 0, 0, False), (2, 3, 1, 2, 60, True)]),
    (
        ingest.log_file_audit,
        "true",
        [("a", 3, 1, 1, 1, 0), ("b", 3, 2, 0, 1, 1), ("c", 0, 0, 0, 0, 0)],
    ),
    (
        feed.returning_and_new_users,
        "true",
        [
            (1, 1, 1, True),
            (1, 2, 1, False),
            (2, 2, 1, True),
            (2, 3, 1, False),
            (4, 2, 1, True),
            (4, 3, 2, False),
            (5, 3, 1, True),
        ],
    ),
    (
        evaluation.saved_model_importance,
        "true",
        [
            ("challenger", "answered", 2, 0.75),
            ("challenger", "tag_count", 1, 0.25),
            ("primary", "answered", 1, 1),
            ("primary", "tag_count", 0, 0),
        ],
    ),
    (
        evaluation.backtest_by_segment,
        "true",
        [
            (-1, "new", 1, 0, 1 / 3, log(1.5), None),
            (0, "new", 1, 1, 1 / 3, log(3), None),
        ]
        + [
            (1, "new", 1, 0, 1 / 3, log(1.5), None),
            (1, "short", 2, 1, 0.5, log(1.5), 1),
        ],
    ),
    (evaluation.calibration_table, "true", [(6, 4, 1 / 3, 0.25), (13, 1, 2 / 3, 1)]),
    (
        users.user_tag_accuracy,
        "user_id = 1",
        [
            (1, "0", 3, 2, 12 / 23, (2 * (2 - 12 / 23) + 1 - 10 / 21) / 3),
            (1, "7", 4, 4, 14 / 24, 2 - 12 / 23),
        ],
    ),
    (
        items.leave_user_out_accuracy,
        "true",
        [(1, 1, 1, 0, 10 / 21), (1, 2, 0, 0, 0.5), (2, 1, 2, 2, 12 / 22)],
    ),
    (
        items.prior_strength_sweep,
        "prior_count = 1",
        [(1, 4, (2 * log(3) + log(2) + log(4)) / 4)],
    ),
    # The rolling mean is 1 before labels 1, 0, 1 and 0, and 2/3 before a label of 0.
    (profiles.recent_window_sweep, "window_size = 5", [(5, 5, (0.5 + 0.5 + 1) / 3)]),
    # Group 5 carries user 3's prior labels: correct for question 2 and incorrect for an unknown question.
    (
        serving.score_next_group,
        "user_id = 3",
        [
            (7, 4, 3, 1, None, 2, 1, 10 / 21),
            (8, 4, 3, 0, None, 2, 1, 10 / 21),
            (9, 5, 3, None, 2 / 3, 2, 1, 10 / 21),
        ],
    ),
    # Question 2 is the only question that any user has yet to attempt.
    (
        serving.plan_next_practice,
        "true",
        [(1, 0, 1, 2 / 3, None, None), (1, 1, 1, 2 / 3, None, None)]
        + [(2, 0, 1, 2 / 3, 2, 2 / 3), (2, 1, 1, 2 / 3, None, None)],
    ),
    (items.unknown_items, "true", [("feed", 8, 2, 1, 4), ("log", 9, 3, 2, 6)]),
    (
        profiles.feature_drift,
        "feature_name = 'tag_count'",
        [
            ("scoring", "tag_count", 8, 2, 1, 8 / 3, 3, sqrt(5) / 3),
            ("training", "tag_count", 7, 3, 1, 2.5, 3, sqrt(3) / 2),
        ],
    ),
    (
        feed.build_replay_feed,
        "prior_group_answers_correct IS NOT NULL",
        [
            (1, 0, 0, 1, 1, 0, 0, None, True, "[]"),
            (2, 1, 50, 1, 1, 0, 0, None, True, "[1, 1]"),
        ]
        + [(4, 2, 70, 2, 1, 0, 0, None, True, "[1, 0, -1]")],
    ),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("worked")
    tables = {
        "interactions": (
            schemas.LOG_SCHEMA,
            [(*event[:5], 0, 0, event[5], None, 1.0) for event in EVENTS],
        ),
        "questions": (schemas.CATALOGUE_SCHEMA, [(1, 1, "7 0 7"), (2, None, None)]),
        "scoring_events": (
            schemas.FEED_SCHEMA,
            [(*event[:2], 100, *event[2:5], 0, None, None, event[5]) for event in FEED],
        ),
        "user_summaries": (
            schemas.USER_STATE_SCHEMA,
            [(1, 2, 1, [1, 0], 1.0, [0.5, 0.5], 0.0, [0.0, 0.0], 0.0, [0.0, 0.0])],
        ),
        "log_uploads": (
            schemas.UPLOADS_SCHEMA,
            [
                (index, name, index % 4 + 1, text)
                for index, (name, text) in enumerate(UPLOAD_LINES)
            ],
        ),
        "model_nodes": (schemas.MODEL_NODES_SCHEMA, MODEL_NODES),
    }
    for name, (schema, rows) in tables.items():
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            path / f"{name}.parquet",
        )
    return str(path)


@pytest.mark.parametrize(
    ("job", "condition", "rows"),
    EXPECTED_RESULTS,
    ids=[job.__name__ for job, _, _ in EXPECTED_RESULTS],
)
def test_job_matches_hand_computed_results(spark, folder, job, condition, rows):
    assert sorted(map(tuple, job(spark, folder).where(condition).collect())) == [
        pytest.approx(row) for row in rows
    ]
