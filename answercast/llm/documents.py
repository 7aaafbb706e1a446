"""Helpers for the document schema that all operators expect: an integer `doc_id` and a `text` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answercast.columns import require_columns


def text_or_empty(docs: DataFrame) -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and a non-null `text`, so that input columns cannot collide with intermediate ones."""
    require_columns(docs, ["doc_id", "text"], "the document table")
    return docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), text_or_empty(docs).alias("text")
    )


def document_key(docs: DataFrame) -> Column:
    """Build a join key that handles null and duplicate ids. Rows with the same id and text share a key.

    Keys sort by id, nulls first.
    """
    return F.struct(
        docs["doc_id"].cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty(docs)).alias("text_hash"),
    )


def assign_fold(num_folds: int) -> Column:
    """Hash `doc_id` to a fold in [0, `num_folds`), so that assignments stay stable as the corpus grows."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
