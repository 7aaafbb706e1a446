"""Exact top-k BM25 search that uses score upper bounds to prune documents before scoring their text.

The index stores bit-sliced Bloom signatures, which give an upper bound on each document's score. The first pass
scores the documents with the highest bounds exactly, giving a threshold that the final top k is guaranteed to
reach. The second pass scores every document whose bound reaches that threshold. Scores are integers, so they do
not depend on summation order.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from answercast.columns import require_columns
from answercast.llm import signatures
from answercast.llm.batches import (
    flatten_lists,
    lengths_to_offsets,
    offsets_to_segment_ids,
    slice_by_size,
    configure_arrow_batch_size,
    concat_ranges,
    split_batches,
    unpack_binary,
)
from answercast.llm.documents import id_and_text, text_or_empty
from answercast.llm.expressions import ascii_lower
from answercast.llm.staging import bitmap_prefilter, store
from answercast.operators.tables import union_all

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Each index row holds either a signature block or the vocabulary and statistics of a batch of documents.
_INDEX_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["keys", "lengths", "slices", "frequencies"], pa.binary()),
        "vocabulary": pa.string(),
        **dict.fromkeys(["documents", "terms"], pa.int64()),
    }
)
_RESULT_DDL = "item_id long, rank int, doc_id long, score long"
_INDEX_BATCH_BYTES = 4 << 20
_LOOKUPS_PER_BATCH = 1 << 20
# Number of candidates scored per requested result to set the pruning threshold.
_CANDIDATES_PER_RESULT = 3


@dataclass(frozen=True)
class SearchSettings:
    """The number of results per query, and the BM25 parameters k1 and b as scaled integers."""

    top: int = 50
    k1_tenths: int = 20
    b_percent: int = 50
    # Approximate number of terms in each block of queries sent to the tasks. Affects performance only.
    terms_at_once: int = 20_000

    def __post_init__(self) -> None:
        if (
            min(self.top, self.terms_at_once, self.k1_tenths + 1) < 1
            or not 0 <= self.b_percent <= 100
        ):
            raise ValueError(
                "top and terms_at_once must be positive, k1_tenths at least 0 and b_percent at most 100"
            )


@dataclass(frozen=True)
class SignatureIndex:
    """The source `texts`, the stored signature and vocabulary `rows`, and the corpus's document and term counts."""

    texts: DataFrame
    rows: DataFrame
    documents: int
    terms: int


class _QueryBlock(NamedTuple):
    """A block of queries, with corpus statistics. Query `i` has the terms `vocabulary[terms[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    terms: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    corpus_documents: int
    corpus_terms: int
    settings: SearchSettings

    def saturation(self, term_freqs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the BM25 term frequency saturation in millionths. It is non-decreasing in `term_freqs`."""
        b_percent = self.settings.b_percent
        length_norm = (
            100
            - b_percent
            + b_percent * lengths * self.corpus_documents // self.corpus_terms
        )
        return (
            10**9
            * term_freqs
            // (1000 * term_freqs + self.settings.k1_tenths * length_norm)
        )


def build_index(docs: DataFrame, bits_per_key: int = 12) -> SignatureIndex:
    """Index the full texts in one pass, without a shuffle. A higher `bits_per_key` leaves fewer documents to rescore.

    Terms are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased. Null and empty
    texts have no terms and never match. Every row is indexed as a document, including duplicates and rows with
    a null id. Other columns are ignored, and empty input gives an index that returns no results.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, limit=_INDEX_BATCH_BYTES):
            counts, keys = (
                signatures.count_terms(batch["text"]),
                batch["key"].to_numpy(),
            )
            summary = {
                "vocabulary": " ".join(counts.vocabulary.to_numpy(False)),
                "frequencies": np.bincount(counts.term).astype(np.int32).tobytes(),
                "documents": np.count_nonzero(counts.lengths),
                "terms": counts.lengths.sum(),
            }
            blocks = [
                {
                    "keys": keys[doc_indices].tobytes(),
                    "lengths": counts.lengths[doc_indices].tobytes(),
                    "slices": slices.tobytes(),
                }
                for doc_indices, slices in signatures.build_bit_sliced_signatures(
                    counts, bits_per_key
                )
            ]
            if blocks:
                yield pa.RecordBatch.from_pylist([summary, *blocks], _INDEX_SCHEMA)

    configure_arrow_batch_size(docs.sparkSession)
    # The key is only used to look texts up. Collisions are safe: every row with the key is rescored from its own text.
    texts = id_and_text(docs).withColumn("key", F.xxhash64("doc_id", "text"))
    rows = store(
        texts.select("key", "text").mapInArrow(
            index_partition, from_arrow_schema(_INDEX_SCHEMA)
        )
    )
    n_documents, n_terms = rows.agg(F.sum("documents"), F.sum("terms")).first()
    return SignatureIndex(texts, rows, n_documents or 0, n_terms or 0)


def search(
    index: SignatureIndex,
    queries: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's `top` documents with a positive score: `item_id`, 1-based `rank`, `doc_id` and `score`.

    For N documents with L terms in total, a term with document frequency df has the IDF weight
    floor(1000 ln((2N + 2) / (2df + 1))). A document of n terms has the length norm m = 100 - b + b n N div L.
    Each distinct query term with term frequency tf adds 10^9 tf div (1000 tf + k1 m) times its weight to the score.
    Ties are broken by `doc_id`, nulls first.

    `queries` must have an integer `item_id` and a `text` of any length; other columns are ignored. Rows with the
    same id, including null, are merged into one query. A query with no terms returns no results.
    """
    require_columns(queries, ["item_id", "text"], "the query table")
    term = F.explode(
        F.regexp_extract_all(
            ascii_lower(text_or_empty(queries)), F.lit(_TERM_PATTERN), 0
        )
    ).alias("term")
    query_terms = store(
        queries.select(
            queries["item_id"].cast("long").alias("item_id"), term
        ).distinct()
    )
    if not index.documents or not (
        n_blocks := math.ceil(query_terms.count() / settings.terms_at_once)
    ):
        return queries.sparkSession.createDataFrame([], _RESULT_DDL)
    blocks = (
        query_terms.where(
            F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block_id
        ).toArrow()
        for block_id in range(n_blocks)
    )
    return union_all(
        _search_block(index, block, settings) for block in blocks if len(block)
    )


def _search_block(
    index: SignatureIndex, query_terms: pa.Table, settings: SearchSettings
) -> DataFrame:
    query_terms = query_terms.sort_by("item_id")
    items, terms = (
        query_terms[name].combine_chunks().dictionary_encode("encode")
        for name in ("item_id", "term")
    )
    doc_freqs = _document_frequencies(index, terms.dictionary)
    idf_weights = np.array(
        [
            math.floor(1000 * math.log((2 * index.documents + 2) / (2 * df + 1)))
            for df in doc_freqs
        ]
    )
    terms_and_offsets = terms.indices.to_numpy(), lengths_to_offsets(
        np.bincount(items.indices)
    )
    block = _QueryBlock(
        terms.dictionary,
        *terms_and_offsets,
        idf_weights,
        index.documents,
        index.terms,
        settings,
    )

    thresholds = np.ones(len(items.dictionary), np.int64)
    first_pass = _top_k_per_query(
        _rescore(index, block, _top_candidates(index, block)), settings.top
    )
    for query, score in (
        first_pass.where(F.col("rank") == settings.top)
        .select("query", "score")
        .collect()
    ):
        thresholds[query] = score
    ranked = _top_k_per_query(
        _rescore(
            index, block, _candidates_reaching_threshold(index, block, thresholds)
        ),
        settings.top,
    )
    item_ids = ranked.sparkSession.createDataFrame(
        pa.table({"query": np.arange(len(thresholds)), "item_id": items.dictionary})
    )
    return store(
        ranked.join(F.broadcast(item_ids), "query").select(
            "item_id", "rank", "doc_id", "score"
        )
    )


def _document_frequencies(index: SignatureIndex, terms: pa.Array) -> list[int]:
    """Return the exact document frequency of each of `terms`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(terms) + 1)
        for batch in batches:
            term_ids = pc.index_in(
                pc.split_pattern(batch["vocabulary"], " ").flatten(), terms
            ).fill_null(len(terms))
            totals += np.bincount(
                term_ids, unpack_binary(batch["frequencies"], np.int32)[0], len(totals)
            )
        matched_ids = np.flatnonzero(totals[:-1])
        yield pa.record_batch(
            {"term": matched_ids, "documents": totals[matched_ids].astype(np.int64)}
        )

    partial_counts = (
        index.rows.select("vocabulary", "frequencies")
        .dropna()
        .mapInArrow(count_partition, "term long, documents long")
    )
    doc_freqs = dict(partial_counts.groupBy("term").sum("documents").collect())
    return [doc_freqs.get(term_id, 0) for term_id in range(len(terms))]


def _upper_bounds(
    batches: Iterator[pa.RecordBatch], block: _QueryBlock
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the document keys and a query-by-document matrix of score upper bounds for each signature block.

    A term that matches one frequency level but not the next is assumed to have the highest frequency in that range.
    """
    hashes = signatures.hash_terms(block.vocabulary)[block.terms]
    weights = block.weights[block.terms]
    query_indices = offsets_to_segment_ids(block.offsets)
    for row in (row for batch in batches for row in batch.to_pylist()):
        keys, lengths = (
            np.frombuffer(row[name], np.int64) for name in ("keys", "lengths")
        )
        slices = np.frombuffer(row["slices"], np.uint8).reshape(
            -1, math.ceil(len(keys) / 8)
        )
        max_tf = np.array(
            [
                *(
                    np.minimum(min_tf - 1, lengths)
                    for min_tf in signatures.TERM_FREQUENCY_LEVELS[1:]
                ),
                lengths,
            ]
        )
        increments = np.diff(block.saturation(max_tf, lengths), axis=0, prepend=0)
        weight_sums = signatures.weighted_slice_sums(
            slices, len(keys), hashes, weights, query_indices, len(block.offsets) - 1
        )
        yield keys, sum(
            weight * increment for weight, increment in zip(weight_sums, increments)
        )


def _signature_rows(index: SignatureIndex) -> DataFrame:
    return index.rows.select("keys", "lengths", "slices").dropna()


def _top_candidates(index: SignatureIndex, block: _QueryBlock) -> DataFrame:
    """Return the first-pass candidates: for each `query`, the `key` of the documents with the highest upper bounds."""
    k = _CANDIDATES_PER_RESULT * block.settings.top

    def select_partition_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = np.zeros((2, len(block.offsets) - 1, k), np.int64)
        for keys, bounds in _upper_bounds(batches, block):
            merged = np.concatenate([top_k, np.broadcast_arrays(bounds, keys)], axis=2)
            top_k = np.take_along_axis(
                merged, merged[:1].argpartition(-k, axis=2)[..., -k:], axis=2
            )
        query_indices, positions = np.nonzero(top_k[0])
        yield pa.record_batch(
            {
                "query": query_indices,
                "score": top_k[0, query_indices, positions],
                "key": top_k[1, query_indices, positions],
            }
        )

    return _top_k_per_query(
        _signature_rows(index).mapInArrow(
            select_partition_top_k, "query long, score long, key long"
        ),
        k,
        "key",
    )


def _candidates_reaching_threshold(
    index: SignatureIndex, block: _QueryBlock, thresholds: np.ndarray
) -> DataFrame:
    """Return a (`query`, `key`) row for every document whose upper bound reaches the query's threshold."""

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, bounds in _upper_bounds(batches, block):
            doc_indices, query_indices = np.nonzero(bounds.T >= thresholds)
            yield pa.record_batch({"query": query_indices, "key": keys[doc_indices]})

    return _signature_rows(index).mapInArrow(find_candidates, "query long, key long")


def _rescore(
    index: SignatureIndex, block: _QueryBlock, candidates: DataFrame
) -> DataFrame:
    """Compute each candidate's exact `score`, keeping positive ones. Each text is fetched once for all of its queries."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            scores
            for batch in split_batches(batches)
            for scores in _exact_scores(batch, block)
        )

    queries_by_key = store(
        candidates.groupBy("key").agg(F.collect_set("query").alias("queries"))
    )
    candidate_texts = bitmap_prefilter(index.texts, queries_by_key, "key").join(
        queries_by_key.hint("shuffle_hash"), "key"
    )
    return candidate_texts.mapInArrow(
        score_batches, "query long, doc_id long, score long"
    )


def _exact_scores(
    batch: pa.RecordBatch, block: _QueryBlock
) -> Iterator[pa.RecordBatch]:
    counts = signatures.count_terms(batch["text"])
    # Map query terms to batch-local term ids. Missing terms get a sentinel id that matches no document.
    local_term_ids = (
        pc.index_in(block.vocabulary, counts.vocabulary)
        .fill_null(len(counts.vocabulary))
        .to_numpy()
    )
    posting_keys = np.append(counts.text << 32 | counts.term, np.iinfo(np.int64).max)
    all_queries, offsets = flatten_lists(batch["queries"])
    all_docs = offsets_to_segment_ids(offsets)
    query_lengths = np.diff(block.offsets)
    for chunk in slice_by_size(query_lengths[all_queries], _LOOKUPS_PER_BATCH):
        queries = all_queries[chunk]
        docs = all_docs[chunk]
        pair_ids = offsets_to_segment_ids(lengths_to_offsets(query_lengths[queries]))
        terms = block.terms[
            concat_ranges(block.offsets[queries], query_lengths[queries])
        ]
        lookup_keys = docs[pair_ids] << 32 | local_term_ids[terms]
        positions = posting_keys.searchsorted(lookup_keys)
        pair_ids, terms, positions = (
            values[posting_keys[positions] == lookup_keys]
            for values in (pair_ids, terms, positions)
        )
        term_scores = block.weights[terms] * block.saturation(
            counts.occurrences[positions], counts.lengths[docs[pair_ids]]
        )
        scores = np.zeros(len(queries), np.int64)
        np.add.at(scores, pair_ids, term_scores)
        scored = pa.record_batch(
            {"query": queries, "doc_id": batch["doc_id"].take(docs), "score": scores}
        )
        yield scored.filter(scores > 0)


def _top_k_per_query(
    scored: DataFrame, count: int, tie_breaker: str = "doc_id"
) -> DataFrame:
    """Return each query's top `count` rows by score, with their `rank`. Spark also applies the limit before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), tie_breaker)
    )
    return scored.withColumn("rank", rank).where(F.col("rank") <= count)
