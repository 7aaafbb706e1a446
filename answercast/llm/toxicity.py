"""Toxicity scoring based on compression distance.

Each text window is compressed with a toxic and a non-toxic zstandard dictionary. The difference in
compressed length (the gain) is calibrated on labelled documents. A text is scored by its most toxic
contiguous span of windows, so surrounding clean text does not dilute a toxic passage.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from answercast.columns import require_columns
from answercast.llm.batches import (
    pack_binary,
    configure_arrow_batch_size,
    release_free_memory,
    split_batches,
    slice_texts_by_bytes,
    unpack_binary,
)
from answercast.llm.dictionaries import (
    DictionaryPair,
    DictionaryTrainer,
    make_gain_scorer,
)
from answercast.llm.documents import id_and_text, text_or_empty
from answercast.llm.staging import bitmap_prefilter, store
from answercast.operators.skew import skew_safe_join
from answercast.sources.scratch import scratch_scope

THRESHOLD = 0.5
SAMPLE_BYTES = 6 << 20

# Compression gains are clipped to this range, with one bin per integer value.
_LOWEST_GAIN, _HIGHEST_GAIN = -2, 8
_NUM_GAIN_BINS = _HIGHEST_GAIN - _LOWEST_GAIN + 1
# Each labelled text is scored out of fold, using dictionaries trained on the other folds.
_NUM_FOLDS = 5
_PASSAGE_WINDOWS = 64
_RIDGE, _NEWTON_STEPS = 0.05, 50


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, per-bin log-likelihood ratios, and regression weights for `_extract_features`."""

    dictionaries: DictionaryPair
    window_evidence: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame) -> Column:
        """Return a column with the probability that each document is toxic."""

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bin_gains = _make_gain_binner(self.dictionaries)
            for texts in batches:
                features = [
                    _extract_features(
                        *bin_gains(texts[text_slice]), self.window_evidence
                    )
                    for text_slice in slice_texts_by_bytes(texts)
                ]
                yield pa.array(_sigmoid(np.concatenate(features) @ self.weights))

        configure_arrow_batch_size(docs.sparkSession)
        # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it for every reference.
        return F.arrow_udf(score_batches, "double").asNondeterministic()(
            text_or_empty(docs)
        )


def train(
    docs: DataFrame, labels: DataFrame, sample_bytes: int = SAMPLE_BYTES
) -> ToxicityModel:
    """Train a model on the documents whose `doc_id` has a `toxic` label of 0 or 1, using only their text.

    Dictionaries are trained on a random sample of distinct, untruncated texts, at most `sample_bytes` per
    class; calibration uses all labelled texts. Labels with a null in either column are ignored, and a document
    with conflicting labels is treated as toxic. If either class is missing, the model returns a constant
    score, which is below the threshold unless all labels are toxic.
    """
    require_columns(labels, ["doc_id", "toxic"], "the label table")
    configure_arrow_batch_size(docs.sparkSession)
    typed_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    )
    doc_labels = typed_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    with scratch_scope(docs.sparkSession):
        doc_labels = store(
            doc_labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        )
        labelled = skew_safe_join(
            bitmap_prefilter(id_and_text(docs), doc_labels, "doc_id"),
            doc_labels,
            "doc_id",
            "inner",
        )
        labelled = store(
            labelled.select(
                "text", "toxic", F.pmod(F.hash("text"), F.lit(_NUM_FOLDS)).alias("fold")
            )
        )

        final_pair, *fold_pairs = _fit_dictionaries(
            _sample_per_class(labelled, sample_bytes)
        )
        release_free_memory()
        binned = store(
            labelled.mapInArrow(
                _make_out_of_fold_binner(fold_pairs), "toxic int, grades binary"
            )
        )
        bin_log_ratios = _bin_log_likelihood_ratios(binned)
        return ToxicityModel(
            final_pair, bin_log_ratios, _calibrate(binned, bin_log_ratios)
        )


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if the score is at least `THRESHOLD`) for each input row.

    Null and empty texts get the score for zero evidence, and long texts are never truncated.
    Null or duplicate ids pass through, other columns are ignored, and empty input gives empty output.
    """
    texts = id_and_text(docs)
    scored = texts.select("doc_id", model.score(texts).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows of `docs` that score below `THRESHOLD`, preserving all columns.

    Long texts are never truncated, and duplicate texts are all kept or all dropped. Null and empty texts
    are kept unless the model classifies a text with zero evidence as toxic.
    """
    return docs.filter(model.score(docs) < THRESHOLD)


def _sample_per_class(labelled: DataFrame, sample_bytes: int) -> pa.Table:
    """Sample the distinct texts with the lowest hashes per class, skipping any over a quarter of `sample_bytes`."""
    text_bytes = F.octet_length("text")
    unit_hash = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53
    eligible = labelled.filter(text_bytes <= sample_bytes / 4)
    bytes_per_class = dict(eligible.groupBy("toxic").agg(F.sum(text_bytes)).collect())
    fractions = F.lit(
        [sample_bytes / max(bytes_per_class.get(label, 0), 1) for label in (0, 1)]
    )
    candidates = eligible.filter(unit_hash < fractions[F.col("toxic")]).distinct()
    with_running_bytes = candidates.withColumn(
        "filled", F.sum(text_bytes).over(Window.partitionBy("toxic").orderBy(unit_hash))
    )
    sample = with_running_bytes.filter(F.col("filled") <= sample_bytes).toArrow()
    return sample.sort_by([("toxic", "ascending"), ("filled", "ascending")])


def _fit_dictionaries(sample: pa.Table) -> list[DictionaryPair]:
    """Return the dictionary pair trained on the full sample, followed by one pair per held-out fold."""
    trainer = DictionaryTrainer(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy()
    )
    return [
        trainer.train(sample["fold"].to_numpy() != fold)
        for fold in range(-1, _NUM_FOLDS)
    ]


def _make_gain_binner(
    pair: DictionaryPair,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    compute_gains = make_gain_scorer(pair)

    def bin_gains(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        gains, offsets = compute_gains(texts)
        return (gains.clip(_LOWEST_GAIN, _HIGHEST_GAIN) - _LOWEST_GAIN).astype(
            np.uint8
        ), offsets

    return bin_gains


def _make_out_of_fold_binner(
    fold_pairs: Sequence[DictionaryPair],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def bin_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        binners = [_make_gain_binner(pair) for pair in fold_pairs]
        for batch in split_batches(batches):
            folds = batch["fold"].to_numpy()
            for fold in np.unique(folds):
                rows = batch.filter(folds == fold)
                yield pa.record_batch(
                    {
                        "toxic": rows["toxic"],
                        "grades": pack_binary(*binners[fold](rows["text"])),
                    }
                )

    return bin_partition


def _bin_log_likelihood_ratios(binned: DataFrame) -> np.ndarray:
    """Return the toxic vs. non-toxic log-likelihood ratio of each gain bin. Unseen bins get 0."""

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins, offsets = unpack_binary(batch["grades"], np.uint8)
            cells = (
                np.repeat(batch["toxic"].to_numpy(), np.diff(offsets)) * _NUM_GAIN_BINS
                + bins
            )
            unique_cells, window_counts = np.unique(cells, return_counts=True)
            yield pa.record_batch(
                {"cell": unique_cells.astype(np.int64), "windows": window_counts}
            )

    counts = np.zeros((2, _NUM_GAIN_BINS))
    for cell, window_count in (
        binned.mapInArrow(count_windows, "cell long, windows long")
        .groupBy("cell")
        .sum("windows")
        .collect()
    ):
        counts.flat[cell] = window_count
    totals = counts.sum(axis=1, keepdims=True)
    if not totals.all():
        return np.zeros(_NUM_GAIN_BINS)
    non_toxic_log_probs, toxic_log_probs = np.log(counts / totals + 1 / totals.sum())
    return toxic_log_probs - non_toxic_log_probs


def _extract_features(
    bins: np.ndarray, offsets: np.ndarray, bin_log_ratios: np.ndarray
) -> np.ndarray:
    """Return per-text features: an intercept, the log-scaled score of the most toxic span, and the log window count.

    A long text is treated as a single passage, with a multiple-comparisons penalty for the number of passages in it.
    """
    window_scores = bin_log_ratios[bins]
    max_span_scores = []
    for start, stop in pairwise(offsets):
        prefix_sums = window_scores[start:stop].cumsum()
        max_span_scores.append(
            (prefix_sums - np.minimum.accumulate(prefix_sums).clip(max=0)).max()
        )
    capped_window_counts = np.diff(offsets).clip(max=_PASSAGE_WINDOWS)
    adjusted_scores = (
        max_span_scores - np.log(np.diff(offsets) / capped_window_counts)
    ).clip(min=0)
    return np.column_stack(
        [
            np.ones(len(adjusted_scores)),
            np.log1p(adjusted_scores),
            np.log(capped_window_counts),
        ]
    )


def _calibrate(binned: DataFrame, bin_log_ratios: np.ndarray) -> np.ndarray:
    """Fit a logistic regression on all labelled texts. The rounded log features have low enough cardinality to collect."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, strength, length = (
                _extract_features(
                    *unpack_binary(batch["grades"], np.uint8), bin_log_ratios
                )
                .round(1)
                .T
            )
            yield pa.record_batch(
                {"toxic": batch["toxic"], "strength": strength, "length": length}
            )

    features_df = binned.mapInArrow(
        featurize, "toxic int, strength double, length double"
    )
    grouped_rows = np.array(
        sorted(features_df.groupBy(*features_df.columns).count().collect())
    ).reshape(-1, 4)
    labels, strength, length, counts = grouped_rows.T
    if len(set(labels)) < 2:
        return np.array(
            [np.log((labels @ counts + 0.5) / ((1 - labels) @ counts + 1)), 0, 0]
        )
    features = np.column_stack([np.ones(len(grouped_rows)), strength, length])
    weights = np.zeros(3)
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + _RIDGE * weights
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + _RIDGE * np.eye(3)
        weights -= np.linalg.solve(hessian, gradient) / 2
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
