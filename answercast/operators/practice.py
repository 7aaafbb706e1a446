"""Score the full catalogue for every user without a user-question cross join.

Each tree split tests either a user feature or a question feature, so a pair reaches a leaf if and only if the
user satisfies the user splits on its path and the question satisfies the question splits. The log-odds of all
pairs are therefore the product of a users-by-leaves matrix and a leaves-by-questions matrix. Each task computes
that product for its users and one block of the catalogue, and emits partial aggregates per section.
"""

import math
from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answercast.columns import (
    QUESTION_FEATURES,
    LOG_ORDER,
    MISSING_VALUE,
    PRIOR_VALUES,
    USER_FEATURES,
)
from answercast.operators.scoring import add_features_from_state
from answercast.operators.skew import get_broadcast_row_limit, repartition_for_explode
from answercast.operators.state import build_state
from answercast.operators.tables import union_all
from answercast.operators.trees import MAX_LOG_ODDS, TreeModel
from answercast.settings import DEFAULT_SETTINGS, Settings
from answercast.sources.scratch import materialize

# Questions are tied if their distances from the target differ by no more than this.
_TIE_TOLERANCE = 1e-12
# Approximate number of user-question log-odds a task holds in memory, and leaves per matrix multiplication.
_PAIRS_AT_ONCE, _LEAVES_AT_ONCE = 1 << 22, 256
_SECTION_SCORES_SCHEMA = "user_id long, part_num int, question_count long, total double, ids array<long>, chances array<double>"


def get_latest_user_features(
    answers: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the fifteen user features for each user's next question, as of their latest answer.

    `answers` must include `question_accuracy`. The `met` column holds the ids of the questions the user has
    answered. It only includes catalogue questions, which bounds its size.
    """
    seen_ids = F.collect_set(
        F.when(F.isnotnull("question_accuracy"), F.col("content_id"))
    ).alias("met")
    latest_answers = answers.groupBy("user_id").agg(
        F.max(F.struct(*LOG_ORDER, *PRIOR_VALUES)).alias("last"), seen_ids
    )
    events = build_state(answers, LOG_ORDER, settings).join(
        latest_answers.select("user_id", "last.*", "met"), "user_id"
    )
    return add_features_from_state(events, settings).select(
        "user_id", *USER_FEATURES, "met"
    )


def recommend_practice_questions(
    users: DataFrame, questions: DataFrame, model: TreeModel, target: float
) -> DataFrame:
    """Per user and section, return the mean predicted probability and the unseen question predicted closest to `target`.

    `users` comes from `get_latest_user_features`. `questions` must have `content_id`, `part_num` and the ten question
    features. Ties are broken by lowest id. The recommendation is null if the user has seen the whole section.
    """
    spark = users.sparkSession
    questions = materialize(
        questions.select("content_id", "part_num", *QUESTION_FEATURES).fillna(
            MISSING_VALUE, QUESTION_FEATURES
        )
    )
    num_blocks = max(math.ceil(questions.count() / get_broadcast_row_limit(spark)), 1)
    users = repartition_for_explode(materialize(users), "user_id")

    def score_block(block_index: int) -> DataFrame:
        block = questions.filter(
            F.pmod(F.xxhash64("content_id"), F.lit(num_blocks)) == block_index
        ).toArrow()
        broadcast_block = spark.sparkContext.broadcast(
            block.sort_by([("part_num", "ascending"), ("content_id", "ascending")])
        )
        return users.mapInArrow(
            _make_section_scorer(
                model.broadcast, model.inputs, broadcast_block, target
            ),
            _SECTION_SCORES_SCHEMA,
        )

    section_scores = (
        union_all(map(score_block, range(num_blocks)))
        .groupBy("user_id", "part_num")
        .agg(
            F.sum("question_count").alias("question_count"),
            (F.sum("total") / F.sum("question_count")).alias("expected_accuracy"),
            F.flatten(F.collect_list(F.arrays_zip("ids", "chances"))).alias("rivals"),
        )
    )
    min_distance = F.array_min(
        F.transform("rivals.chances", lambda probability: F.abs(probability - target))
    )
    best_candidate = F.array_min(
        F.filter(
            "rivals",
            lambda candidate: F.abs(candidate["chances"] - target)
            <= min_distance + _TIE_TOLERANCE,
        )
    )
    recommendation_columns = {
        "next_content_id": best_candidate["ids"],
        "next_probability": best_candidate["chances"],
    }
    return section_scores.withColumns(recommendation_columns).drop("rivals")


def _make_section_scorer(
    broadcast_trees: Broadcast,
    feature_names: tuple[str, ...],
    broadcast_block: Broadcast,
    target: float,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a `mapInArrow` function that scores users against one block and yields `_SECTION_SCORES_SCHEMA` rows.

    The function is self-contained, so this package does not need to be installed on executors.
    """

    def iter_leaf_vectors(
        users: pa.RecordBatch, questions: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (leaf value * user mask, question mask) for each leaf reached by at least one pair."""
        feature_sides = [int(name in questions.column_names) for name in feature_names]
        feature_values = [
            np.asarray((users, questions)[side][name], float)
            for side, name in zip(feature_sides, feature_names, strict=True)
        ]
        root_masks = np.ones(len(users), bool), np.ones(len(questions), bool)
        for nodes in (
            tree.tolist() for trees in broadcast_trees.value for tree in trees
        ):
            stack = [(len(nodes) - 1, root_masks)]
            while stack:
                node, masks = stack.pop()
                feature_index, threshold, (left, right, missing), value, height = nodes[
                    node
                ]
                if not height:
                    yield value * masks[0], masks[1]
                    continue
                side = feature_sides[feature_index]
                next_nodes = np.where(
                    feature_values[feature_index] == MISSING_VALUE,
                    missing,
                    np.where(feature_values[feature_index] <= threshold, left, right),
                )
                for child in sorted({left, right, missing}):
                    if (child_mask := masks[side] & (next_nodes == child)).any():
                        stack.append(
                            (
                                child,
                                (
                                    (masks[0], child_mask)
                                    if side
                                    else (child_mask, masks[1])
                                ),
                            )
                        )

    def predict_probabilities(users: pa.RecordBatch, questions: pa.Table) -> np.ndarray:
        log_odds = np.zeros((len(users), len(questions)))
        for leaf_batch in batched(iter_leaf_vectors(users, questions), _LEAVES_AT_ONCE):
            user_matrix, question_matrix = (
                np.array(vectors, float) for vectors in zip(*leaf_batch, strict=True)
            )
            log_odds += user_matrix.T @ question_matrix
        return 1 / (1 + np.exp(-log_odds.clip(-MAX_LOG_ODDS, MAX_LOG_ODDS)))

    def summarise_sections(
        users: pa.RecordBatch, questions: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        probabilities = predict_probabilities(users, questions)
        content_ids = questions["content_id"].combine_chunks()
        distances = np.abs(probabilities - target)
        seen_indices = (
            pc.index_in(users["met"].flatten(), content_ids).fill_null(-1).to_numpy()
        )
        user_indices = np.repeat(
            np.arange(len(users)), pc.list_value_length(users["met"])
        )
        distances[user_indices[seen_indices >= 0], seen_indices[seen_indices >= 0]] = (
            np.inf
        )
        for part_num, start, count in zip(
            *np.unique(questions["part_num"], return_index=True, return_counts=True)
        ):
            section_distances = distances[:, start : start + count]
            # Regardless of other blocks, a question can only be selected if it is closer than all those with lower ids.
            running_min = np.minimum.accumulate(
                np.insert(section_distances, 0, np.inf, axis=1), axis=1
            )
            rows, columns = np.nonzero(
                (section_distances < running_min[:, :-1])
                & (section_distances <= running_min[:, -1:] + _TIE_TOLERANCE)
            )
            offsets = rows.searchsorted(np.arange(len(users) + 1)).astype(np.int32)
            yield pa.record_batch(
                {
                    "user_id": users["user_id"],
                    "part_num": np.full(len(users), part_num),
                    "question_count": np.full(len(users), count),
                    "total": probabilities[:, start : start + count].sum(axis=1),
                    "ids": pa.ListArray.from_arrays(
                        offsets, content_ids.take(start + columns)
                    ),
                    "chances": pa.ListArray.from_arrays(
                        offsets, probabilities[rows, start + columns]
                    ),
                }
            )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if len(questions := broadcast_block.value):
            users_per_chunk = math.ceil(_PAIRS_AT_ONCE / len(questions))
            for batch in batches:
                for start in range(0, len(batch), users_per_chunk):
                    yield from summarise_sections(
                        batch.slice(start, users_per_chunk), questions
                    )

    return score_batches
