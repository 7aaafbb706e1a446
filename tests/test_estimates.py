"""Tests that iterative fits converge to the optimum and sketches stay within their error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from answercast.columns import FEATURES, LABEL
from answercast.operators import ability, priors, sketches
from answercast.operators.items import approx_user_counts
from answercast.plans import (
    evaluation,
    evaluation_sql,
    items,
    items_sql,
    profiles,
    profiles_sql,
    users,
    users_sql,
)
from tests.compare import assert_same_rows, run_sql
from tests.tables import collect_sorted_rows, table


def log_likelihood(counts, alpha, beta):
    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    posteriors = (
        log_beta(correct + alpha, answered - correct + beta)
        for answered, correct in counts
    )
    return sum(posterior - log_beta(alpha, beta) for posterior in posteriors)


def assert_maximizes_likelihood(counts, fit):
    assert fit.question_count == len(counts)
    assert fit.log_likelihood == pytest.approx(
        log_likelihood(counts, fit.alpha, fit.beta), abs=1e-6
    )
    grid = np.geomspace(*priors.PRIOR_BOUNDS, 16)
    neighbors = [
        (fit.alpha * a_scale, fit.beta * b_scale)
        for a_scale in (0.999, 1, 1.001)
        for b_scale in (0.999, 1, 1.001)
    ]
    candidates = np.clip(
        [*neighbors, *((alpha, beta) for alpha in grid for beta in grid)],
        *priors.PRIOR_BOUNDS,
    )
    assert (
        max(log_likelihood(counts, *candidate) for candidate in candidates)
        <= fit.log_likelihood + 1e-7
    )


def assert_near_percentile(value, sorted_values, percentile, slack):
    low, high = np.quantile(
        sorted_values,
        [(percentile - slack) / 100, (percentile + slack) / 100],
        method="inverted_cdf",
    )
    assert low - 1e-9 * max(1, abs(low)) <= value <= high + 1e-9 * max(1, abs(high))


def solve_ridge_regression(answers, penalty):
    """Solve the weighted ridge normal equations for (user, question, label, weight) tuples."""
    entities = sorted(
        {("user", row[0]) for row in answers}
        | {("question", row[1]) for row in answers}
    )
    design = np.array(
        [
            [entity in (("user", row[0]), ("question", row[1])) for entity in entities]
            for row in answers
        ]
    )
    labels, weights = np.array([row[2:] for row in answers], dtype=float).T
    mean = np.average(labels, weights=weights)
    weighted = design.T * weights
    effects = np.linalg.solve(
        weighted @ design + penalty * np.eye(len(entities)), weighted @ (labels - mean)
    )
    return dict(
        zip(
            entities,
            zip(weighted.sum(axis=1), mean + effects, strict=True),
            strict=True,
        )
    )


def assert_effects(effects_df, expected):
    actual = {
        (row.kind, row.entity_id): (row.answered, row.adjusted_accuracy)
        for row in effects_df.collect()
    }
    assert actual == {
        entity: pytest.approx(values, abs=1e-5) for entity, values in expected.items()
    }


def test_beta_prior_maximizes_likelihood(spark, small_data):
    count_rows = run_sql(
        f"FROM ({items_sql.QUESTION_COUNTS}) WHERE answered > 0", small_data
    ).to_pylist()
    counts = [(row["answered"], row[LABEL]) for row in count_rows]
    assert_maximizes_likelihood(counts, items.fit_beta_prior(spark, small_data).first())


@pytest.mark.parametrize(
    "counts",
    [
        [(100, 70)] * 20,
        [(5, 5)] * 9,
        [(9, 0), (9, 9), (7, 7)],
        [(1, 1), (1, 1), (1, 0)],
        [(10**7, 10**6), (50, 40), (9, 3)],
        [],
    ],
    ids=[
        "all alike",
        "all correct",
        "all or nothing",
        "single answers",
        "one popular",
        "no answers",
    ],
)
def test_beta_prior_maximizes_likelihood_on_edge_cases(spark, counts):
    assert_maximizes_likelihood(
        counts,
        priors.fit_beta_prior(
            table(spark, f"answered bigint, {LABEL} bigint", counts)
        ).first(),
    )


def test_ability_and_ease_match_ridge_solution(spark, odd_data):
    known_answers_sql = f"SELECT user_id, content_id, {LABEL}, 1 FROM ({items_sql.ANSWERS_WITH_ACCURACY}) WHERE question_accuracy NOTNULL"
    answers = [
        tuple(row.values()) for row in run_sql(known_answers_sql, odd_data).to_pylist()
    ]
    assert_effects(
        items.fit_ability_and_ease(spark, odd_data), solve_ridge_regression(answers, 20)
    )


def test_ability_and_ease_converge_when_one_user_dominates_a_question(spark):
    answers = [
        (1, 1, 1, 200_000),
        (1, 2, 0, 3),
        (2, 2, 0, 100_000),
        (2, 2, 1, 20_000),
        (3, 2, 1, 5),
        (4, 3, 1, 2),
    ]
    counts_df = table(
        spark, f"user_id int, content_id int, {LABEL} int, copies int", answers
    )
    exploded_df = counts_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    effects_df = ability.fit_ability_and_ease(
        exploded_df, table(spark, "content_id int", zip([1, 2, 3])), 20, 1e-5
    )
    assert_effects(effects_df, solve_ridge_regression(answers, 20))


def test_approx_percentiles_with_skewed_partitions(spark):
    df = spark.range(0, 100_000, numPartitions=7).selectExpr(
        "if(id % 3 = 0, 5, pow(id, 2)) AS x", "null AS nothing"
    )
    df = df.where("x > 4e9 OR x % 10 < 2")
    sorted_values = np.sort(df.toPandas().x)
    actual = sketches.approx_percentiles(
        df, ["x", "nothing"], range(1, 100), error=0.002
    ).collect()
    assert [(row.name, row.row_count) for row in actual] == [
        ("x", len(sorted_values))
    ] * 99
    for row in actual:
        assert_near_percentile(row.value, sorted_values, row.pct, slack=0.2)


def test_approx_auc_with_ties_and_class_imbalance(spark):
    score_expr = "if(id % 3 = 0, 50000, id) AS x"
    df = spark.range(0, 100_000, numPartitions=5).selectExpr(
        score_expr, f"int(pmod(hash(id), 1e7) < id) AS {LABEL}"
    )
    pdf = df.toPandas()
    num_positives = pdf[LABEL].sum()
    exact_auc = (pdf.x.rank()[pdf[LABEL] == 1].mean() - (num_positives + 1) / 2) / (
        len(pdf) - num_positives
    )
    assert collect_sorted_rows(sketches.approx_auc(df, ["x"], error=0.002)) == [
        pytest.approx(("x", 100_000, exact_auc), abs=0.002)
    ]


def test_finds_heavy_hitters_among_long_tail_users(spark):
    user_id_expr = "if(id % 500 = 0, -1, if(id % 3 = 0, -2, id)) AS user_id"
    answers_df = spark.range(0, 50_000, numPartitions=6).selectExpr(user_id_expr)
    assert collect_sorted_rows(sketches.find_heavy_hitter_users(answers_df, 0.002)) == [
        (-2, 16_633, 50_000),
        (-1, 100, 50_000),
    ]


def test_approx_user_counts_ignore_duplicates_at_high_cardinality(spark):
    answers_df = spark.range(60_000).selectExpr(
        "id % 40000 AS user_id", "id DIV 30000 AS content_id"
    )
    questions_df = table(
        spark,
        "content_id bigint, part_num int, tags string",
        [(0, 1, "a a"), (1, 1, "a b")],
    )
    counts = {
        (kind, name): count
        for kind, name, count in approx_user_counts(answers_df, questions_df).collect()
    }
    expected_per_question = pytest.approx(30_000, rel=0.05)
    expected_total = pytest.approx(40_000, rel=0.05)
    assert counts == {
        ("question", "0"): expected_per_question,
        ("question", "1"): expected_per_question,
        ("part", "1"): expected_total,
        ("tag", "a"): expected_total,
        ("tag", "b"): expected_per_question,
    }
    duplicated_df = answers_df.union(answers_df).repartition(3)
    assert_same_rows(
        approx_user_counts(duplicated_df, questions_df),
        approx_user_counts(answers_df, questions_df),
    )


def test_approx_users_per_item_is_exact_at_low_cardinality(spark, odd_data):
    assert_same_rows(
        items.approx_users_per_item(spark, odd_data),
        run_sql(items_sql.EXACT_USERS_PER_ITEM, odd_data),
    )


def test_approx_history_lengths_within_tolerance(spark, medium_data):
    lengths = np.sort(
        run_sql(f"FROM ({users_sql.USER_COUNTS}) WHERE answered > 0", medium_data)[
            "answered"
        ]
    )
    actual = collect_sorted_rows(users.approx_history_lengths(spark, medium_data))
    assert [row[:2] for row in actual] == [
        (percentile, len(lengths)) for percentile in (10, 25, 50, 75, 90, 95, 99)
    ]
    for percentile, _, length in actual:
        assert_near_percentile(length, lengths, percentile, slack=0.2)


def test_approx_feature_quantiles_within_tolerance(spark, medium_data):
    values_by_feature = (
        run_sql(profiles_sql.FEATURE_VALUES, medium_data)
        .to_pandas()
        .groupby("feature_name")
        .value
    )
    actual = (
        profiles.approx_feature_quantiles(spark, medium_data)
        .toPandas()
        .sort_values("pct")
    )
    assert len(actual) == 99 * len(FEATURES)
    for name, quantiles in actual.groupby("feature_name"):
        sorted_values = np.sort(values_by_feature.get_group(name))
        assert quantiles.cut_point.is_monotonic_increasing
        assert set(quantiles.row_count) == {len(sorted_values)}
        for quantile in quantiles.itertuples():
            assert_near_percentile(
                quantile.cut_point, sorted_values, quantile.pct, slack=0.15
            )


def test_approx_feature_auc_within_tolerance(spark, medium_data):
    expected = (
        run_sql(profiles_sql.EXACT_FEATURE_AUC, medium_data)
        .sort_by("feature_name")
        .to_pylist()
    )
    actual = collect_sorted_rows(profiles.approx_feature_auc(spark, medium_data))
    assert actual == [pytest.approx(tuple(row.values()), abs=0.004) for row in expected]


def test_approx_model_auc_within_tolerance(spark, small_data):
    expected = run_sql(evaluation_sql.EXACT_MODEL_AUC, small_data).sort_by("model")
    actual = evaluation.approx_model_auc(spark, small_data).toArrow().sort_by("model")
    assert_same_rows(actual.drop_columns("auc"), expected.drop_columns("auc"))
    assert actual["auc"].to_pylist() == pytest.approx(
        expected["auc"].to_pylist(), abs=0.0008
    )
