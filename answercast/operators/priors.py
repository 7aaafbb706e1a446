"""Tune the prior used to smooth question accuracies."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answercast.columns import LABEL
from answercast.functions.formulas import smoothed_accuracy, summed_log_loss
from answercast.functions.gamma import digamma, log_gamma, trigamma
from answercast.operators.items import count_answers
from answercast.operators.skew import skew_safe_join
from answercast.settings import DEFAULT_SETTINGS, Settings
from answercast.sources.scratch import materialize

PRIOR_BOUNDS = (0.01, 1000.0)

# The log-likelihood has three kinds of term: log_gamma(correct + alpha), log_gamma(wrong + beta) and
# -log_gamma(answered + alpha + beta). Each row holds the coefficients of alpha and beta for one kind.
_TERM_COEFFICIENTS = np.array([[1.0, 0.0], [0.0, 1.0], [1.0, 1.0]])
_LINE_SEARCH_STEP_SIZES = (1.0, 8.0, 3.0, 0.5, 0.2, 0.05, 0.01)
_GRID_POINTS_PER_AXIS = 7
_MAX_NEWTON_STEPS = 60
_STEP_TOLERANCE = 1e-3


def compute_leave_user_out_accuracy(
    answers: DataFrame, questions: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per user and question, return the user's counts, plus the counts and smoothed accuracy of all other users."""
    totals = questions.select(
        "content_id",
        F.col("answered").alias("all_answered"),
        F.col(LABEL).alias("all_correct"),
    )
    user_question_counts = skew_safe_join(
        count_answers(answers, "user_id", "content_id"),
        materialize(totals),
        "content_id",
        "inner",
    )
    other_answered = F.col("all_answered") - F.col("answered")
    other_correct = F.col("all_correct") - F.col(LABEL)
    return user_question_counts.select(
        "user_id",
        "content_id",
        "answered",
        LABEL,
        other_answered.alias("other_answered"),
        other_correct.alias("other_correct"),
        smoothed_accuracy(other_correct, other_answered, settings).alias(
            "question_accuracy"
        ),
    )


def sweep_prior_strengths(
    answers: DataFrame, questions: DataFrame, strengths: Sequence[int]
) -> DataFrame:
    """Compute the leave-one-user-out log-loss for each symmetric prior strength."""
    answered = F.col("answered")
    correct = F.col(LABEL)

    def build_metrics_struct(strength: int) -> Column:
        prior_settings = replace(
            DEFAULT_SETTINGS, prior_correct=strength, prior_wrong=strength
        )
        probability = smoothed_accuracy(
            F.col("other_correct"), F.col("other_answered"), prior_settings
        )
        loss = summed_log_loss(probability, correct, answered - correct)
        return F.struct(
            F.lit(strength).alias("prior_count"),
            F.coalesce(F.sum(answered), F.lit(0)).alias("row_count"),
            F.try_divide(F.sum(loss), F.sum(answered)).alias("logloss"),
        )

    trials = compute_leave_user_out_accuracy(answers, questions).agg(
        F.array(*map(build_metrics_struct, strengths)).alias("trials")
    )
    return trials.select(F.inline("trials"))


def fit_beta_prior(questions: DataFrame) -> DataFrame:
    """Fit a maximum-likelihood Beta prior for question accuracy from the counts, and return it as one row.

    Runs Newton's method on log(alpha) and log(beta) within `PRIOR_BOUNDS`, initialised by a grid search.
    Each iteration is one aggregation that evaluates the log-likelihood and its derivatives at several step sizes.
    """
    questions = materialize(
        questions.filter(F.col("answered") > 0).select("answered", LABEL)
    )
    optimum = _maximise_likelihood(_LogLikelihood(questions))
    alpha, beta = np.exp(optimum.position).clip(*PRIOR_BOUNDS).tolist()
    fitted_columns = {
        "alpha": F.lit(alpha),
        "beta": F.lit(beta),
        "log_likelihood": F.lit(optimum.likelihood),
    }
    return questions.agg(F.count("*").alias("question_count")).withColumns(
        fitted_columns
    )


@dataclass(frozen=True)
class _LikelihoodPoint:
    """A point (log(alpha), log(beta)) with its log-likelihood, gradient and Hessian."""

    position: np.ndarray
    likelihood: float
    gradient: np.ndarray
    hessian: np.ndarray

    def newton_step(self) -> np.ndarray:
        """Return a Newton ascent step, keeping parameters with an active bound constraint fixed."""
        lower, upper = np.log(PRIOR_BOUNDS)

        def is_bound_active(direction: np.ndarray) -> np.ndarray:
            return ((self.position <= lower) & (direction < 0)) | (
                (self.position >= upper) & (direction > 0)
            )

        free_mask = ~is_bound_active(self.gradient)
        step = self._step_along(free_mask)
        return self._step_along(free_mask & ~is_bound_active(step))

    def _step_along(self, free_mask: np.ndarray) -> np.ndarray:
        step = np.zeros(2)
        if free_mask.any():
            eigenvalues, eigenvectors = np.linalg.eigh(
                self.hessian[np.ix_(free_mask, free_mask)]
            )
            step[free_mask] = eigenvectors @ (
                eigenvectors.T
                @ self.gradient[free_mask]
                / np.maximum(np.abs(eigenvalues), 1e-9)
            )
        return step / max(1.0, np.abs(step).max())


class _LogLikelihood:
    """The log-likelihood as a table of weighted log_gamma(count + parameter) terms, with identical terms combined."""

    def __init__(self, questions: DataFrame):
        answered = F.col("answered")
        correct = F.col(LABEL)
        terms = []
        for kind, (count, sign) in enumerate(
            [(correct, 1), (answered - correct, 1), (answered, -1)]
        ):
            # The second term is the question's contribution to the normalising constant.
            for value, weight in (count, sign), (F.lit(0), -sign):
                terms.append(
                    F.struct(
                        F.lit(kind).alias("kind"),
                        value.alias("count"),
                        F.lit(weight).alias("weight"),
                    )
                )
        grouped_terms = questions.select(F.inline(F.array(*terms))).groupBy(
            "kind", "count"
        )
        self._terms = materialize(grouped_terms.agg(F.sum("weight").alias("weight")))
        argument = F.col("count") + F.col("offset")
        self._sums = [
            F.sum(F.col("weight") * function(argument))
            for function in (log_gamma, digamma, trigamma)
        ]

    def best_of(self, positions: np.ndarray) -> _LikelihoodPoint:
        """Clip the points to the bounds and return the one with the highest likelihood, using one aggregation."""
        positions = positions.clip(*np.log(PRIOR_BOUNDS))
        offsets = F.array(
            *(F.lit(row) for row in _TERM_COEFFICIENTS @ np.exp(positions).T)
        )
        candidate_terms = self._terms.select(
            "*", F.posexplode(offsets[F.col("kind")]).alias("candidate", "offset")
        )
        sums = np.zeros((len(positions), len(_TERM_COEFFICIENTS), len(self._sums)))
        for candidate, kind, *values in (
            candidate_terms.groupBy("candidate", "kind").agg(*self._sums).collect()
        ):
            sums[candidate, kind] = values
        best_index = sums[:, :, 0].sum(axis=1).argmax()
        values, first_derivatives, second_derivatives = sums[best_index].T
        # Apply the chain rule to get derivatives with respect to log(alpha) and log(beta).
        jacobian = _TERM_COEFFICIENTS * np.exp(positions[best_index])
        gradient = jacobian.T @ first_derivatives
        hessian = jacobian.T @ np.diag(second_derivatives) @ jacobian + np.diag(
            gradient
        )
        return _LikelihoodPoint(
            positions[best_index], float(values.sum()), gradient, hessian
        )


def _maximise_likelihood(likelihood: _LogLikelihood) -> _LikelihoodPoint:
    grid_axis = np.linspace(*np.log(PRIOR_BOUNDS), _GRID_POINTS_PER_AXIS)
    best = likelihood.best_of(np.array(list(product(grid_axis, grid_axis))))
    for _ in range(_MAX_NEWTON_STEPS):
        step = best.newton_step()
        if np.abs(step).max() < _STEP_TOLERANCE:
            # Near the optimum, rounding error masks any gain in likelihood, but each full Newton
            # step still doubles the number of correct digits.
            best = likelihood.best_of(np.array([best.position + step]))
            return replace(
                best,
                position=best.position
                + best.newton_step().clip(-_STEP_TOLERANCE, _STEP_TOLERANCE),
            )
        candidate = likelihood.best_of(
            best.position + np.outer(_LINE_SEARCH_STEP_SIZES, step)
        )
        if candidate.likelihood <= best.likelihood:
            return best
        best = candidate
    raise ArithmeticError(f"the prior did not converge in {_MAX_NEWTON_STEPS} steps")
