"""Test the staging tables used by the corpus operators. All texts are synthetic."""

import random

from pyspark.sql import functions as F

from answercast.llm.staging import store, store_text
from tests.llm.corpora import prose, collect_sorted_rows, table


def size_on_disk(staged_df):
    return (
        staged_df.select("_metadata.file_path", "_metadata.file_size")
        .distinct()
        .agg(F.sum("file_size"))
        .first()[0]
    )


def test_text_staging_uses_less_disk_than_default_staging(spark):
    rng = random.Random(1)
    lines_df = table(spark, [(prose(rng, 60),) for _ in range(2000)], "line string")
    text_staged_df = store_text(lines_df)
    default_staged_df = store(lines_df)
    assert collect_sorted_rows(text_staged_df) == collect_sorted_rows(default_staged_df)
    assert size_on_disk(text_staged_df) < 0.8 * size_on_disk(default_staged_df)
