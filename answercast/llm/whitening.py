"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

The covariance matrix is never materialized. Tasks centre their vectors and multiply them by a thin block of
directions, so each task and the driver need O(dimensions * components) memory instead of O(dimensions^2).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answercast.columns import require_columns
from answercast.llm.batches import (
    to_list_array,
    configure_arrow_batch_size,
    unpack_binary,
)
from answercast.llm.jacobi_davidson import leading_eigenpairs
from answercast.llm.staging import store
from answercast.sources.scratch import scratch_scope

# Vectors are stored in binary blocks of about this many entries, which tasks read far faster than arrays.
_BLOCK_ENTRIES = 1 << 12


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform. The columns of `components` are unit eigenvectors, by descending `variances`.

    The mean of the `count` training vectors is `mean` plus `remainder`, a correction for rounding error.
    """

    count: int
    mean: np.ndarray
    remainder: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def accepts(self, vector: Column) -> Column:
        """Return whether a vector is finite and has the fitted dimension."""
        return is_finite(vector) & (F.size(vector) == len(self.mean))

    def transform(self, vector: Column) -> Column:
        """Return the whitened vector as an array, or null if the vector fails `accepts`."""
        mean = self.mean
        mean_correction = self.remainder
        projection = self.components / np.sqrt(self.variances)

        def project(vectors: pa.Array) -> pa.Array:
            is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
            matrix = vectors.flatten().to_numpy().reshape(is_valid.sum(), len(mean))
            whitened = (matrix - mean - mean_correction) @ projection
            rows = to_list_array(
                whitened.ravel(), np.arange(len(whitened) + 1) * whitened.shape[1]
            )
            return rows.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))

        return F.arrow_udf(project, "array<double>")(
            F.when(self.accepts(vector), vector.cast("array<double>"))
        )


def is_finite(vector: Column) -> Column:
    """Return false if a vector is null or empty, or contains a null, NaN or infinite entry."""
    is_bounded = (F.array_max(vector) < float("inf")) & (
        F.array_min(vector) > float("-inf")
    )
    return F.coalesce(is_bounded & ~F.exists(vector, F.isnull), F.lit(False))


def fit(
    embeddings: DataFrame,
    components: int = 32,
    column: str = "embedding",
    inner_steps: int = 6,
) -> WhiteningModel:
    """Fit up to `components` principal components to the valid vectors in `column`, in double precision.

    Non-finite vectors are excluded, as are vectors whose dimension is not the most common one (ties go to the
    smaller). Duplicate rows all count, and other columns are ignored. Zero-variance directions cannot be scaled
    and are dropped, so an empty table or identical vectors give no components. Each component's largest-magnitude
    entry is positive; components with equal variance form an arbitrary orthogonal basis. `inner_steps` limits the
    data passes per round of correction equations and affects only performance.
    """
    require_columns(embeddings, [column], "the embedding table")
    if components < 1:
        raise ValueError("components must be at least 1")
    finite_vectors = embeddings.select(embeddings[column].alias("vector")).filter(
        is_finite(F.col("vector"))
    )
    size_counts = finite_vectors.groupBy(F.size("vector").alias("size")).count()
    if (most_common := size_counts.orderBy(F.desc("count"), "size").first()) is None:
        return WhiteningModel(
            0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0
        )

    with scratch_scope(embeddings.sparkSession):
        vectors = CentredVectors(
            finite_vectors.filter(F.size("vector") == most_common["size"]),
            most_common["size"],
        )
        eigenpairs = leading_eigenpairs(
            vectors.covariance_times, vectors.size, components, inner_steps
        )
    # Below this fraction of the largest variance, scaling would mostly amplify rounding errors.
    has_variance = eigenpairs.values > 1e-10 * eigenpairs.values.max(initial=0.0)
    axes = eigenpairs.vectors[:, has_variance]
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])])
    variances = eigenpairs.values[has_variance]
    return WhiteningModel(
        vectors.count,
        vectors.mean,
        vectors.remainder,
        axes * signs,
        variances,
        vectors.total_variance,
    )


def whiten(
    embeddings: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Return `embeddings` with `column` whitened. Vectors that fail `model.accepts` become null."""
    configure_arrow_batch_size(embeddings.sparkSession)
    return embeddings.withColumn(column, model.transform(embeddings[column]))


def identity_error(
    embeddings: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity, or 0 with no components.

    On the training data this measures solver error; on new embeddings it measures drift.
    """
    if not (num_components := len(model.variances)):
        return 0.0
    valid_embeddings = embeddings.filter(model.accepts(embeddings[column]))
    with scratch_scope(embeddings.sparkSession):
        whitened = CentredVectors(
            valid_embeddings.select(model.transform(embeddings[column])), num_components
        )
        return float(
            np.abs(
                whitened.covariance_times(np.eye(num_components))
                - np.eye(num_components)
            ).max()
        )


class CentredVectors:
    """A single-column DataFrame of finite vectors of dimension `size`, materialized for repeated passes."""

    def __init__(self, vectors: DataFrame, size: int):
        def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block_size = max(_BLOCK_ENTRIES // size, 1) * size
            for values in (batch[0].flatten().to_numpy() for batch in batches):
                blocks = [
                    values[start : start + block_size].tobytes()
                    for start in range(0, len(values), block_size)
                ]
                yield pa.record_batch({"block": pa.array(blocks, pa.binary())})

        configure_arrow_batch_size(vectors.sparkSession)
        self.size = size
        self._blocks = store(
            vectors.select(vectors[0].cast("array<double>")).mapInArrow(
                to_blocks, "block binary"
            )
        )
        totals = self._sum(
            lambda rows: np.append(rows.sum(axis=0), len(rows)), size + 1
        )
        self.count = int(totals[-1])
        self.mean = mean = totals[:-1] / max(self.count, 1)
        moments = self._average(
            lambda rows: np.append(
                (rows - mean).sum(axis=0), ((rows - mean) ** 2).sum()
            ),
            size + 1,
        )
        self.remainder = moments[:-1]
        self.total_variance = float(moments[-1] - self.remainder @ self.remainder)

    def covariance_times(self, directions: np.ndarray) -> np.ndarray:
        """Multiply the population covariance matrix (normalized by `count`) by `directions` in a single pass."""
        mean, mean_correction = self.mean, self.remainder

        def partial_product(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean - mean_correction
            return (centred.T @ (centred @ directions)).ravel()

        return self._average(partial_product, directions.size).reshape(directions.shape)

    def _average(
        self, batch_fn: Callable[[np.ndarray], np.ndarray], output_size: int
    ) -> np.ndarray:
        return self._sum(batch_fn, output_size) / max(self.count, 1)

    def _sum(
        self, batch_fn: Callable[[np.ndarray], np.ndarray], output_size: int
    ) -> np.ndarray:
        """Sum `batch_fn` results element-wise in Spark, so the collected size is independent of the partition count."""
        size = self.size

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            matrices = (
                unpack_binary(batch["block"], np.float64)[0].reshape(-1, size)
                for batch in batches
            )
            total = sum(map(batch_fn, matrices), np.zeros(output_size))
            yield pa.record_batch({"entry": np.arange(output_size), "value": total})

        partial_sums = self._blocks.mapInArrow(
            sum_partition, "entry long, value double"
        )
        totals = (
            partial_sums.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
        )
        return np.bincount(
            totals["entry"].to_numpy(), totals["value"].to_numpy(), output_size
        )
