"""Word-level hidden Markov language model, trained with Baum-Welch on the full corpus.

Texts are split on ASCII whitespace, with A-Z lowercased, and terminated with an end token. Each state emits the
end token, one of the most frequent words, or a shared rare-word symbol. That symbol's probability is divided among
all rare words and one unseen word using add-one smoothing, so every text has a proper probability.

The size of the model's matrices is bounded by the settings. The word count table grows with the corpus and stays
distributed: the most frequent words are sent to every task, and the rest are looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answercast.llm import hidden_markov
from answercast.llm.batches import (
    EncodedWords,
    to_list_array,
    offsets_to_segment_ids,
    pack_binary,
    configure_arrow_batch_size,
    find_run_offsets,
    split_batches,
    split_words,
    unpack_binary,
)
from answercast.llm.documents import document_key, id_and_text
from answercast.llm.hidden_markov import Parameters
from answercast.llm.staging import store

END, RARE, FIRST_WORD = range(3)

# A task merges and flushes its partial word counts once it has buffered this many rows.
_MAX_PARTIAL_COUNTS = 1 << 20
# Expected counts are reduced in blocks of this many values, each block by a single task.
_COUNT_BLOCK_SIZE = 1 << 12
# Bytes of text per scoring batch. Larger batches amortize the cost of each step over more sequences.
_SCORING_BATCH_BYTES = 6 << 20


@dataclass(frozen=True)
class ModelSettings:
    """Model size and training hyperparameters."""

    states: int = 8
    iterations: int = 5
    # Maximum number of frequent words with their own emission symbol; each must occur at least `min_emitted_count`
    # times. None removes the limit, so the model, which is sent to every task, grows with the vocabulary.
    emitted_words: int | None = 16_000
    min_emitted_count: int = 3
    # Minimum number of word counts sent to every task. Affects performance only.
    listed_words: int = 200_000
    seed: int = 0

    def __post_init__(self) -> None:
        if (self.emitted_words or 0) < 0:
            raise ValueError("emitted_words must not be negative")


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent `words`, their `counts`, and corpus totals. The first `emitted` words have their own symbols."""

    words: pa.Array
    counts: np.ndarray
    emitted: int
    texts: int
    tokens: int
    distinct_words: int

    @property
    def add_one_total(self) -> int:
        """Add-one denominator: the token count, plus one per distinct token (including end) and one for unseen tokens."""
        return self.tokens + self.distinct_words + (self.texts > 0) + 1

    @property
    def rare_total(self) -> int:
        """The portion of `add_one_total` contributed by words without their own symbol."""
        rare_tokens = self.tokens - self.texts - int(self.counts[: self.emitted].sum())
        return rare_tokens + self.distinct_words - self.emitted + 1

    @property
    def symbol_type(self) -> np.dtype:
        """The smallest dtype that can represent every symbol."""
        return np.min_scalar_type(FIRST_WORD + self.emitted)

    def unigram(self) -> np.ndarray:
        """Return the add-one smoothed probability of each symbol."""
        weights = np.concatenate(
            [[self.texts + 1, self.rare_total], self.counts[: self.emitted] + 1]
        )
        return weights / weights.sum()

    def ranks(self, words: EncodedWords) -> np.ndarray:
        """Return each distinct word's index in `self.words`, or `len(self.words)` if it is out of vocabulary (OOV)."""
        return (
            pc.index_in(words.distinct, self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )

    def symbols(
        self, words: EncodedWords, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts as symbols, including end tokens, and return them with the per-text offsets."""
        symbols = np.where(ranks < self.emitted, ranks + FIRST_WORD, RARE).astype(
            self.symbol_type
        )[words.codes]
        return np.insert(symbols, words.offsets[1:], END), words.offsets + np.arange(
            len(words.offsets)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `word_counts` has one (`word`, `count`) row per distinct word in the training corpus."""

    vocabulary: Vocabulary
    parameters: Parameters
    word_counts: DataFrame


def train(docs: DataFrame, settings: ModelSettings = ModelSettings()) -> LanguageModel:
    """Build the vocabulary and fit the model, running each Baum-Welch iteration over the full corpus.

    A null or empty text counts as a single end token, and duplicate rows are counted each time. Empty input
    gives a model with an empty vocabulary.
    """
    configure_arrow_batch_size(docs.sparkSession)
    texts = id_and_text(docs).select("text")
    partial_counts = texts.mapInArrow(_count_words, "word string, count long")
    word_counts = store(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    vocabulary = _build_vocabulary(word_counts, settings)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_words(batch["text"])
            yield pa.record_batch(
                {
                    "symbols": pack_binary(
                        *vocabulary.symbols(words, vocabulary.ranks(words))
                    )
                }
            )

    sequences = store(texts.mapInArrow(encode, "symbols binary"))
    unigram = vocabulary.unigram()
    parameters = hidden_markov.initial_parameters(
        unigram, settings.states, settings.seed
    )
    for _ in range(settings.iterations):
        parameters = hidden_markov.m_step(
            _aggregate_expected_counts(sequences, vocabulary.symbol_type, parameters),
            unigram,
        )
    return LanguageModel(vocabulary, parameters, word_counts.dropna())


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each input row, returning `doc_id`, `n_tokens`, `n_known`, `base_score` and `score`.

    `score` is the log10 probability of the full text under the model, and `base_score` is the same under an
    add-one unigram baseline. `n_known` counts the tokens seen in training. A null or empty text counts as a
    single end token. Null and duplicate ids pass through, and other columns are ignored.
    """
    vocabulary = model.vocabulary
    rows = id_and_text(docs)
    rows = rows.select(document_key(rows).alias("key"), "text")

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _score_in_vocabulary(batch, vocabulary, parameters)
            for batch in split_batches(batches, limit=_SCORING_BATCH_BYTES)
        )

    def find_oov_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extract_oov_words(batch, vocabulary) for batch in split_batches(batches)
        )

    parameters = model.parameters
    key_type = rows.schema["key"].dataType.simpleString()
    score_schema = f"key {key_type}, n_tokens long, n_known long, n_unlisted long, base_score double, score double"
    oov_words = rows.mapInArrow(find_oov_words, f"word string, keys array<{key_type}>")
    occurrences = oov_words.join(model.word_counts, "word", "left").select(
        F.inline("keys"), "count"
    )
    corrections = occurrences.groupBy("doc_id", "text_hash").agg(
        F.count("*").alias("met"),
        F.count("count").alias("known"),
        F.sum(F.log10(F.col("count") + 1)).alias("gain"),
    )
    corrections = corrections.select(
        F.struct("doc_id", "text_hash").alias("key"), "met", "known", "gain"
    )

    # Rows with the same id and text share a key, so divide their summed corrections by the number of copies.
    n_copies = F.col("met") / F.col("n_unlisted")
    known_delta, score_delta = (
        F.coalesce(F.col(name) / n_copies, F.lit(0.0)) for name in ("known", "gain")
    )
    scored = rows.mapInArrow(score_batches, score_schema).join(
        corrections, "key", "left"
    )
    return scored.select(
        "key.doc_id",
        "n_tokens",
        (F.col("n_known") + F.round(known_delta).cast("long")).alias("n_known"),
        *((F.col(name) + score_delta).alias(name) for name in ("base_score", "score")),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts for one partition. End tokens are counted under a null word."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return sums.rename_columns(["word", "count"]).to_batches()

    buffer = []
    for batch in split_batches(batches):
        words = split_words(batch["text"])
        tokens = pa.concat_arrays([words.distinct, pa.nulls(1, words.distinct.type)])
        buffer.append(
            pa.table(
                {
                    "word": tokens,
                    "count": np.append(np.bincount(words.codes), len(batch)),
                }
            )
        )
        if sum(map(len, buffer)) >= _MAX_PARTIAL_COUNTS:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _build_vocabulary(word_counts: DataFrame, settings: ModelSettings) -> Vocabulary:
    end_count = F.when(F.col("word").isNull(), F.col("count"))
    eligible_word = F.when(F.col("count") >= settings.min_emitted_count, F.col("word"))
    totals = word_counts.agg(
        F.sum(end_count), F.sum("count"), F.count("word"), F.count(eligible_word)
    )
    n_texts, n_tokens, n_distinct, n_emitted = totals.first()
    if settings.emitted_words is not None:
        n_emitted = min(n_emitted, settings.emitted_words)
    vocab_size = max(settings.listed_words, n_emitted)
    # Prefilter on a minimum count so that each task does not contribute a full top-k list of its own.
    min_count, n_selected = 0, 0
    for log2_count, n_words in sorted(
        word_counts.groupBy(F.floor(F.log2("count"))).count().collect(), reverse=True
    ):
        if n_selected <= vocab_size:
            min_count = 2**log2_count
            n_selected = n_selected + n_words
    frequent = (
        word_counts.dropna()
        .filter(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "word")
    )
    top_words = frequent.limit(vocab_size).toArrow()
    top_counts = top_words["count"].to_numpy()
    return Vocabulary(
        top_words["word"].combine_chunks(),
        top_counts,
        n_emitted,
        n_texts or 0,
        n_tokens or 0,
        n_distinct,
    )


def _aggregate_expected_counts(
    sequences: DataFrame, symbol_dtype: np.dtype, parameters: Parameters
) -> Parameters:
    """Run the E-step: sum expected counts within each partition, then reduce each block across partitions."""
    size = len(parameters.flattened())
    block_offsets = np.append(np.arange(0, size, _COUNT_BLOCK_SIZE), size)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_counts = (
            hidden_markov.expected_counts(
                parameters, *unpack_binary(batch["symbols"], symbol_dtype)
            )
            for batch in batches
        )
        total = sum((counts.flattened() for counts in batch_counts), np.zeros(size))
        yield pa.record_batch(
            {"start": block_offsets[:-1], "values": pack_binary(total, block_offsets)}
        )

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for start, values in zip(
                batch["start"].to_pylist(), batch["values"], strict=True
            ):
                totals[start] = totals.get(start, 0) + np.frombuffer(values.as_py())
        return (
            pa.record_batch({"start": [start], "values": [total.tobytes()]})
            for start, total in totals.items()
        )

    block_schema = "start long, values binary"
    total = np.zeros(size)
    for start, values in (
        sequences.mapInArrow(count_partition, block_schema)
        .repartition("start")
        .mapInArrow(sum_blocks, block_schema)
        .collect()
    ):
        total[start : start + _COUNT_BLOCK_SIZE] = np.frombuffer(values)
    return parameters.refilled(total)


def _score_in_vocabulary(
    batch: pa.RecordBatch, vocabulary: Vocabulary, parameters: Parameters
) -> pa.RecordBatch:
    """Score a batch, treating every out-of-vocabulary word as unseen in training."""
    words = split_words(batch["text"])
    ranks = vocabulary.ranks(words)
    text_indices = offsets_to_segment_ids(words.offsets)
    log_counts = np.log10(np.append(vocabulary.counts, 0)[ranks] + 1)

    def sum_per_text(distinct_word_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, distinct_word_values[words.codes], len(batch))

    n_words = np.diff(words.offsets)
    n_oov = sum_per_text(ranks == len(vocabulary.words)).astype(np.int64)
    log_numerators = sum_per_text(log_counts) + np.log10(vocabulary.texts + 1)
    rare_log_probs = sum_per_text(
        (ranks >= vocabulary.emitted) * (log_counts - np.log10(vocabulary.rare_total))
    )
    return pa.record_batch(
        {
            "key": batch["key"],
            "n_tokens": n_words + 1,
            "n_known": n_words - n_oov + (vocabulary.texts > 0),
            "n_unlisted": n_oov,
            "base_score": log_numerators
            - (n_words + 1) * np.log10(vocabulary.add_one_total),
            "score": hidden_markov.log10_likelihoods(
                parameters, *vocabulary.symbols(words, ranks)
            )
            + rare_log_probs,
        }
    )


def _extract_oov_words(batch: pa.RecordBatch, vocabulary: Vocabulary) -> pa.RecordBatch:
    """Return one row per OOV word, with the document key of each occurrence. Grouping avoids hot keys in the join."""
    words = split_words(batch["text"])
    positions = np.flatnonzero(
        (vocabulary.ranks(words) == len(vocabulary.words))[words.codes]
    )
    positions = positions[words.codes[positions].argsort(kind="stable")]
    codes = words.codes[positions]
    keys = batch["key"].take(words.offsets.searchsorted(positions, "right") - 1)
    return pa.record_batch(
        {
            "word": words.distinct.take(np.unique(codes)),
            "keys": to_list_array(keys, find_run_offsets(codes)),
        }
    )
