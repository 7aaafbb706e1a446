"""Joint estimation of user ability and question ease.

Each answer is modelled as the overall accuracy plus a user effect plus a question effect, with a
ridge penalty on the effects. Given the question effects, a user's effect is a shrunken mean of their
residuals. Substituting that leaves one linear equation per question, solved here by preconditioned
conjugate gradients. Alternating least squares would converge slowly when one user dominates a question.

Answers are aggregated to (user, question) pairs, where `weight` is the number of answers and
`surplus` is the number of correct answers minus the number expected from the overall accuracy.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from answercast.columns import LABEL
from answercast.operators.items import count_answers
from answercast.operators.skew import skew_safe_join
from answercast.sources.scratch import materialize

_MAX_STEPS = 500


def fit_ability_and_ease(
    answers: DataFrame, catalogue: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Return each user's accuracy adjusted for question ease, and each catalogued question's adjusted for user ability.

    Every effect is within `tolerance` of the exact optimum.
    """
    catalogued_answers = skew_safe_join(
        answers, catalogue.select("content_id"), "content_id", "inner"
    )
    counts = materialize(count_answers(catalogued_answers, "user_id", "content_id"))
    overall_accuracy = (
        counts.agg(F.try_divide(F.sum(LABEL), F.sum("answered"))).first()[0] or 0.0
    )
    surplus = F.col(LABEL) - overall_accuracy * F.col("answered")
    pairs = counts.select(
        "user_id",
        "content_id",
        F.col("answered").alias("weight"),
        surplus.alias("surplus"),
    )

    question_effects = _solve_question_effects(pairs, penalty, tolerance)
    total_weight = F.sum("weight")
    residual_sum = F.sum(F.col("surplus") - F.col("weight") * F.col("effect"))
    by_user = skew_safe_join(
        pairs, question_effects, "content_id", columns=["effect"]
    ).groupBy("user_id")
    user_effects = by_user.agg(
        total_weight.alias("answered"),
        (residual_sum / (total_weight + penalty)).alias("effect"),
    )

    def format_effects(effects: DataFrame, kind: str, id_column: str) -> DataFrame:
        adjusted_accuracy = (overall_accuracy + F.col("effect")).alias(
            "adjusted_accuracy"
        )
        return effects.select(
            F.lit(kind).alias("kind"),
            F.col(id_column).alias("entity_id"),
            "answered",
            adjusted_accuracy,
        )

    return format_effects(user_effects, "user", "user_id").unionByName(
        format_effects(question_effects, "question", "content_id")
    )


def _solve_question_effects(
    pairs: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    effect = F.col("effect")
    residual = F.col("residual")
    direction = F.col("direction")
    diagonal = F.col("diagonal")
    matvec = F.col("image")
    # A user has at most one pair per question, so partitioning pairs by user is not skewed. Every
    # iteration reuses that partitioning, and a lost partition is recomputed from the materialized counts.
    pairs = pairs.repartition("user_id").sortWithinPartitions("user_id").persist()
    try:
        state = materialize(_initial_solver_state(pairs, penalty))
        for _ in range(_MAX_STEPS):
            state = materialize(_with_matvec_product(state, pairs, penalty))
            max_residual, residual_norm_sq, curvature, cross_term, matvec_norm_sq = (
                state.agg(
                    F.max(F.abs(residual)),
                    F.sum(residual * residual / diagonal),
                    F.sum(direction * matvec),
                    F.sum(residual * matvec / diagonal),
                    F.sum(matvec * matvec / diagonal),
                ).first()
            )
            alpha = residual_norm_sq / curvature if curvature else 0.0
            state = state.withColumns(
                {
                    "effect": effect + alpha * direction,
                    "residual": residual - alpha * matvec,
                }
            )
            # The penalty makes the system diagonally dominant, so the error is at most residual / penalty.
            if (max_residual or 0.0) <= tolerance * penalty:
                return state
            beta = (
                residual_norm_sq - 2 * alpha * cross_term + alpha**2 * matvec_norm_sq
            ) / residual_norm_sq
            state = state.withColumn(
                "direction", residual / diagonal + beta * direction
            )
    finally:
        pairs.unpersist()
    raise ArithmeticError(
        f"the question effects did not converge in {_MAX_STEPS} steps"
    )


def _initial_solver_state(pairs: DataFrame, penalty: float) -> DataFrame:
    """Initialize each question with a zero `effect`, its equation's `residual` and `diagonal`, and a search `direction`."""
    terms = pairs.withColumns(
        {
            "residual": _partial_out_user_effect(F.col("surplus"), penalty),
            "diagonal": F.col("weight") * (1 - _user_weight_share(penalty)),
        }
    )
    equations = terms.groupBy("content_id").agg(
        F.sum("weight").alias("answered"),
        F.sum("residual").alias("residual"),
        (F.sum("diagonal") + penalty).alias("diagonal"),
    )
    return equations.withColumns(
        {"effect": F.lit(0.0), "direction": F.col("residual") / F.col("diagonal")}
    )


def _with_matvec_product(
    state: DataFrame, pairs: DataFrame, penalty: float
) -> DataFrame:
    """Add `image`, the product of the system matrix and `direction`, in one pass over the pairs."""
    joined = skew_safe_join(pairs, state, "content_id", columns=["direction"])
    pair_terms = joined.select(
        "content_id",
        _partial_out_user_effect(F.col("weight") * F.col("direction"), penalty).alias(
            "image"
        ),
    )
    terms = state.withColumn("image", penalty * F.col("direction")).unionByName(
        pair_terms, allowMissingColumns=True
    )
    return terms.groupBy("content_id").agg(
        *(F.sum(name).alias(name) for name in terms.columns if name != "content_id")
    )


def _user_weight_share(penalty: float) -> Column:
    return F.col("weight") / (
        F.sum("weight").over(Window.partitionBy("user_id")) + penalty
    )


def _partial_out_user_effect(value: Column, penalty: float) -> Column:
    """Return the residual of a pair's `value` after subtracting the regularized user effect."""
    return value - _user_weight_share(penalty) * F.sum(value).over(
        Window.partitionBy("user_id")
    )
