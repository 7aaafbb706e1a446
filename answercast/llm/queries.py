"""Queries that run each operator on a folder of corpus tables and return a compact, auditable result."""

import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answercast.llm import (
    bpe,
    chat,
    decontamination,
    jaccard_join,
    language_model,
    lexical_search,
    licenses,
    neighbours,
    quality,
    sharding,
    toxicity,
    whitening,
)
from answercast.llm.batches import release_free_memory
from answercast.llm.documents import assign_fold, text_or_empty
from answercast.llm.expressions import nested_literal
from answercast.llm.license_rules import RULES, Rule
from answercast.llm.staging import store
from answercast.sources.scratch import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"

# Every occurrence of these phrases is reported, regardless of the other rules.
BASE_LICENSE_RULES = (
    Rule("mit", ("license",), "under the mit license", pinned=True),
    Rule("apache-2", ("apache",), "apache license version 2", pinned=True),
    Rule("cc-by-nc", ("nc",), "cc by nc", pinned=True),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from a corpus folder."""
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))


def load_corpus_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the corpus tokenizer from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    tokenizer = bpe.load_tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    release_free_memory()
    return tokenizer


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on `docs` with the folder's labels, excluding the 20% holdout set."""
    return toxicity.train(
        docs, read_table(spark, folder, "labels").filter(~_label_is_held_out())
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    docs = read_table(spark, folder, "documents")
    scored = toxicity.score_documents(docs, train_toxicity_model(spark, docs, folder))
    return scored.select(
        "doc_id", _label_is_held_out().alias("held_out"), "score", "predicted"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 10 nearest neighbours among all embeddings for each row whose `vec_id` is divisible by 100."""
    embeddings = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 100 == 0), k=10
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on six of seven folds."""
    docs = read_table(spark, folder, "documents")
    held_out = assign_fold(7).eqNullSafe(2)
    model = language_model.train(docs.filter(~held_out))
    train_tokens = F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens")
    scored = language_model.score_documents(docs, model).withColumn(
        "held_out", held_out
    )
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, either verbatim or with substituted values."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.flag_documents(docs, benchmark)


def shard_manifest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the documents as shards, to scratch space by default, and return a manifest of the written rows."""
    docs = read_table(spark, folder, "documents")
    path = output or posixpath.join(new_scratch_path(spark, "sharding"), "shards")
    written = sharding.write_shards(docs, sharding.extend_directory(docs), path)
    depth = F.length("shard") - 1
    n_bytes = F.octet_length(text_or_empty(written)).cast("long")
    return written.select(
        "doc_id", "shard", depth.alias("local_depth"), n_bytes.alias("n_bytes")
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's base phrase positions, and its license labels from the base rules and from all rules."""
    scanned = licenses.scan_licenses(
        read_table(spark, folder, "documents"), (*RULES, *BASE_LICENSE_RULES)
    )
    return scanned.withColumn(
        "base", F.filter("detections", lambda detection: detection["pinned"])
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first").cast("long").alias("first_word"),
        F.array_max("base.first").cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then parse the output and hash the recovered turns and loss-masked text."""
    formatted = F.col("formatted")
    parsed = chat.format_conversations(turns).withColumns(
        {
            "turns": chat.parse_conversation(formatted),
            "loss_text": chat.extract_loss_text(formatted, F.col("loss_spans")),
        }
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length(formatted).cast("long").alias("formatted_chars"),
        "escaped_turns",
    )


def similar_documents(
    spark: SparkSession, folder: str, count_links: bool = False
) -> DataFrame:
    """Assign documents to connected components, linking pairs with Jaccard similarity >= 85% on four-word shingles.

    `count_links` adds each document's link count, at the cost of one comparison per pair of distinct near-duplicates.
    """
    settings = jaccard_join.JoinSettings(
        words=4, min_percent=85, count_links=count_links
    )
    return jaccard_join.similarity_components(
        read_table(spark, folder, "documents"), settings
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read_table(spark, folder, "documents"),
        load_corpus_tokenizer(tokenizer_dir),
        and_decode=True,
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", *digests)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Project each finite embedding onto 32 whitened components, with diagnostics for auditing the fit.

    Values are first quantized to integers with a large offset, which keeps sums exact and exposes numerically
    unstable centring. `deviation` is n squared times the squared distance from the mean, or null on overflow.
    """
    finite = read_table(spark, folder, "embeddings").filter(
        whitening.is_finite(F.col("embedding"))
    )
    quantized = F.transform(
        "embedding", lambda x: F.floor(64 * x.cast("double")) + 1_000_000
    )
    vectors = store(finite.select("vec_id", quantized.alias("embedding")))
    model = whitening.fit(vectors, components=32)
    vector = F.col("embedding")
    vectors = vectors.filter(model.accepts(vector))
    n = F.lit(model.count).cast("long")

    totals = sorted(
        vectors.select(F.posexplode(vector)).groupBy("pos").sum("col").collect()
    )
    diffs = F.zip_with(
        vector,
        nested_literal([total for _, total in totals], "array<long>"),
        lambda x, total: n * x - total,
    )
    deviation = F.aggregate(
        diffs,
        F.lit(0).cast("long"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )
    projected = vectors.select(
        "vec_id",
        deviation.alias("deviation"),
        model.transform(vector).alias("coordinates"),
    )
    return projected.select(
        "vec_id", "deviation", F.posexplode("coordinates").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.get(nested_literal(model.explained.tolist(), "array<double>"), "place").alias(
            "explained"
        ),
        F.lit(whitening.identity_error(vectors, model)).alias("identity_error"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base limits and the rules learned from labels."""
    statistics = store(quality.text_statistics(read_table(spark, folder, "documents")))
    rules = quality.learn_rules(
        statistics, read_table(spark, folder, "labels").filter(~_label_is_held_out())
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    result_cols = "base_failed", "kept", "rule", _label_is_held_out().alias("held_out")
    return quality.apply_quality_rules(statistics, rules).select(
        "doc_id", *count_cols, *result_cols
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 documents by lexical relevance for each benchmark item."""
    index = lexical_search.build_index(read_table(spark, folder, "documents"))
    return lexical_search.search(index, read_table(spark, folder, "benchmark"))


def _label_is_held_out() -> Column:
    return assign_fold(5).eqNullSafe(0)
