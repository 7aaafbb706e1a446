"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from answercast.operators.tables import create_local_table

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu é ñu öl".split()

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "key row score hash line lines kept tokens place chunk region count labels _unwanted".split()


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    return create_local_table(spark, rows, StructType.fromDDL(schema_ddl)).coalesce(2)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of IDs and texts, with extra columns to expose name collisions in operators."""
    return table(spark, rows, "doc_id long, text string").withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def prose(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count))


def split_ascii_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def has_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
