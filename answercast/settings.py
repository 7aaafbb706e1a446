"""Settings and hyperparameters that affect results, with their production defaults."""

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Settings:
    """Configuration for feature computation and user splits.

    Scoring must use the same `recent_window` as the training run and the saved user state.
    """

    # Number of latest answers in each user's rolling window.
    recent_window: int = 15
    # Pseudo-counts that smooth accuracy toward the prior mean when there are few observations.
    prior_correct: float = 10.0
    prior_wrong: float = 10.0
    # Default tag for untagged questions.
    missing_tag: str = "0"

    # Limit training to this many users, lowest IDs first; 0 means no limit.
    max_users: int = 0
    # Fraction of users reserved for question statistics and excluded from training and validation.
    reserved_share: float = 0.5
    reserved_seed: int = 7
    # Fraction of the remaining users held out for validation.
    validation_share: float = 0.2
    validation_seed: int = 1234
    # Maximum number of latest answers kept per user in each split; 0 means no limit.
    train_cap: int = 200
    validation_cap: int = 100

    def __post_init__(self) -> None:
        if self.recent_window < 1:
            raise ValueError("recent_window must be at least 1")
        if min(self.prior_correct, self.prior_wrong) <= 0:
            raise ValueError("prior_correct and prior_wrong must be positive")
        if not (0 <= self.reserved_share <= 1 and 0 <= self.validation_share <= 1):
            raise ValueError(
                "reserved_share and validation_share must lie between 0 and 1"
            )
        if min(self.max_users, self.train_cap, self.validation_cap) < 0:
            raise ValueError(
                "max_users, train_cap and validation_cap must not be negative"
            )


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for a gradient-boosted tree classifier."""

    name: str
    max_depth: int
    # 0 means no limit.
    max_leaves: int = 0
    # Whether each split learns a default direction for missing values instead of treating them as low values.
    routes_missing: bool = False
    max_iterations: int = 1000
    # Early stopping triggers when any of these validation metrics has not improved for `patience` iterations.
    metrics: tuple[str, ...] = ("logloss",)
    patience: int = 50
    learning_rate: float = 0.05
    # Fraction of rows sampled per tree, and the minimum number of sampled rows per leaf.
    subsample: float = 0.5
    min_leaf_rows: int = 200
    max_bins: int = 64
    # Maximum total learning rate of consecutive trees that share a split search; 0 runs one search per tree.
    shared_search_rate: float = 0.4
    seed: int = 11
    # Feature importance type: "split_count" or "gain_share".
    importance: str = "split_count"

    def __post_init__(self) -> None:
        if not 0 <= self.max_depth <= 30 or self.max_leaves < 0 or self.max_leaves == 1:
            raise ValueError(
                "max_depth must lie between 0 and 30, and max_leaves must be 0 or at least 2"
            )
        if (
            min(
                self.max_iterations,
                self.patience,
                self.min_leaf_rows,
                self.max_bins - 1,
            )
            < 1
        ):
            raise ValueError(
                "max_iterations, patience and min_leaf_rows must be at least 1, and max_bins at least 2"
            )
        if not (0 < self.learning_rate <= 1 and 0 < self.subsample <= 1):
            raise ValueError(
                "learning_rate and subsample must be above 0 and at most 1"
            )
        if not self.metrics or not set(self.metrics) <= {"logloss", "auc"}:
            raise ValueError("metrics must name logloss, auc or both")

    @property
    def trees_per_search(self) -> int:
        """Number of consecutive trees whose splits are selected using the same log-odds."""
        return max(int(round(self.shared_search_rate / self.learning_rate, 9)), 1)


DEFAULT_SETTINGS = Settings()

PRIMARY_PARAMS = BoostingParams("primary", max_depth=20, max_leaves=600)
CHALLENGER_PARAMS = BoostingParams(
    "challenger", max_depth=10, routes_missing=True, importance="gain_share"
)
MODEL_NAMES = (PRIMARY_PARAMS.name, CHALLENGER_PARAMS.name)

# Smaller trees and a higher learning rate, for faster experiments.
COMPACT_PRIMARY_PARAMS = replace(
    PRIMARY_PARAMS,
    max_depth=12,
    max_leaves=64,
    learning_rate=0.1,
    metrics=("logloss", "auc"),
)
COMPACT_CHALLENGER_PARAMS = replace(
    CHALLENGER_PARAMS, max_depth=4, learning_rate=0.1, metrics=("auc",)
)
