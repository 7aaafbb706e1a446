"""Single-pass approximations with guaranteed error bounds, for when ranking every row is too expensive."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from answercast.columns import LABEL
from answercast.operators.metrics import area_under_curve
from answercast.operators.tables import create_local_table
from answercast.sources import schemas

# Partial sketches are merged across this many shards so that no single task has to merge them all.
_NUM_SHARDS = 1024


def build_quantile_sketch(
    df: DataFrame, columns: Sequence[str], error: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Summarise the non-null values of each column as a bounded number of weighted points.

    Returns `keys`, the column's `name`, a `value` and its `weight`. The weighted CDF is within
    `error` of the exact empirical CDF everywhere. `row_count` sums to the exact count.
    """
    # Split the error budget evenly between the point spacing and Spark's sketch, which can be off
    # by twice its nominal error on small inputs.
    num_points = math.ceil(1 / error)
    quantile_levels = F.lit((np.arange(num_points) + 0.5) / num_points)
    sketches = [
        F.struct(
            F.lit(name).alias("name"),
            F.count(name).alias("weight"),
            F.percentile_approx(
                F.col(name).cast("double"), quantile_levels, 4 * num_points
            ).alias("values"),
        )
        for name in columns
    ]
    shards = df.withColumn(
        "shard", F.pmod(F.spark_partition_id(), _NUM_SHARDS)
    ).groupBy("shard", *keys)
    merged = shards.agg(F.array(*sketches).alias("sketches")).select(
        *keys, F.inline("sketches")
    )
    exploded = merged.select(
        *keys, "name", "weight", F.posexplode("values").alias("point", "value")
    )
    return exploded.withColumn(
        "row_count", F.when(F.col("point") == 0, F.col("weight")).otherwise(0)
    ).drop("point")


def approx_percentiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int], error: float
) -> DataFrame:
    """Estimate the `value` at each percentile (`pct`) of each column (`name`), with rank error at most `error`."""
    column_stats = (
        build_quantile_sketch(df, columns, error)
        .groupBy("name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.percentile(
                "value", F.lit(np.array(percentiles) / 100), F.col("weight")
            ).alias("value"),
        )
    )
    stats_with_pct = column_stats.withColumn(
        "pct", F.lit(np.array(percentiles, dtype=np.int32))
    )
    return stats_with_pct.select(
        "name", "row_count", F.inline(F.arrays_zip("pct", "value"))
    )


def approx_auc(df: DataFrame, columns: Sequence[str], error: float) -> DataFrame:
    """Estimate the `auc` of each column (`name`) to within `error`, using its non-null values as scores for the label.

    AUC depends only on the two classes' score distributions, so its error is bounded by the sum of their errors.
    """
    weight, is_correct = F.col("weight"), F.col(LABEL)
    weights_by_score = (
        build_quantile_sketch(df, columns, error / 2, [LABEL])
        .groupBy("name", "value")
        .agg(
            F.sum(weight * is_correct).alias("correct"),
            F.sum(weight * (1 - is_correct)).alias("wrong"),
            F.sum("row_count").alias("row_count"),
        )
    )
    wrong_below = F.sum("wrong").over(
        Window.partitionBy("name").orderBy("value")
    ) - F.col("wrong")
    auc = area_under_curve(F.col("correct"), F.col("wrong"), F.col("wrong_below"))
    ranked = weights_by_score.withColumn("wrong_below", wrong_below)
    return ranked.groupBy("name").agg(
        F.sum("row_count").alias("row_count"), auc.alias("auc")
    )


def find_heavy_hitter_users(answers: DataFrame, min_share: float) -> DataFrame:
    """Return the users who account for at least `min_share` of all answers, with exact counts.

    A fixed-size frequent-items sketch finds the candidates with no false negatives. A second
    pass counts only those candidates, which avoids shuffling a row for every user.
    """
    (candidate_ids,) = answers.freqItems(["user_id"], max(min_share / 2, 1e-4)).first()
    candidates = create_local_table(
        answers.sparkSession,
        zip(candidate_ids),
        schemas.schema(candidate=schemas.BIGINT),
    )
    joined = answers.join(
        F.broadcast(candidates), F.col("user_id") == F.col("candidate"), "left"
    )
    counts = joined.groupBy(F.col("candidate").alias("user_id")).agg(
        F.count("*").alias("answered")
    )
    counts_with_total = counts.withColumn(
        "total_answered", counts.agg(F.sum("answered")).scalar()
    )
    return counts_with_total.filter(
        F.isnotnull("user_id")
        & (F.col("answered") / F.col("total_answered") >= min_share)
    )
