"""Filtering documents by statistics of their text: two fixed limits, and then rules learned from labels.

Everything runs as built-in expressions. A text's statistics come from its own row, so no text is shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answercast.columns import require_columns
from answercast.llm import decision_list
from answercast.llm.decision_list import RuleLearningSettings, Rule
from answercast.llm.documents import id_and_text, text_or_empty

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WINDOW_WORDS = 3
# The classes of characters that are counted.
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": r"\p{Lu}",
    "n_digits": "0-9",
    "n_stops": ".!?",
}

# What rules may test besides `n_words`, as a count and the count that it is divided by.
_RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}
FEATURES = (*_RATIOS, "n_words")


@dataclass(frozen=True)
class BaseLimits:
    """What a document must meet before any learned rule is asked."""

    min_words: int = 50
    max_repeat_percent: int = 50

    def are_failed(self) -> Column:
        words = F.col("n_words")
        return (words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * words
        )


def text_statistics(docs: DataFrame) -> DataFrame:
    """One row per input row: `doc_id`, counts over its whole text, and the `FEATURES` made of them.

    Words lie between ASCII white space, and lines between line feeds; lines without a word do not count.
    `word_chars` counts the code points in words, `n_dup_lines` the lines that equal an earlier one, and
    `n_repeat_words` the words in any three-word window that occurs more than once. Null, empty and blank texts
    have 0 throughout. Repeated rows stay repeated, other columns are ignored, and an empty table stays empty.
    """
    return _with_statistics(id_and_text(docs), "doc_id")


def learn_rules(
    statistics: DataFrame,
    labels: DataFrame,
    limits: BaseLimits = BaseLimits(),
    settings: RuleLearningSettings = RuleLearningSettings(),
) -> tuple[Rule, ...]:
    """Rules that reject documents whose `quality` label is 0, learned from all labelled ones within the `limits`.

    Null labels and ids are passed over, and a document with conflicting labels counts as poor. Without
    examples of both kinds there is no rule.
    """
    require_columns(labels, ["doc_id", "quality"], "the label table")
    verdicts = labels.groupBy("doc_id").agg(
        F.min(F.col("quality").cast("int")).alias("quality")
    )
    labelled = (
        statistics.filter(~limits.are_failed())
        .select("doc_id", *FEATURES)
        .join(verdicts, "doc_id")
    )
    return decision_list.learn_decision_list(
        labelled, FEATURES, F.col("quality") == 0, settings
    )


def apply_quality_rules(
    statistics: DataFrame, rules: Sequence[Rule], limits: BaseLimits = BaseLimits()
) -> DataFrame:
    """Add `base_failed`, the `rule` that rejects a document within the limits, if any, and whether it is `kept`."""
    rule = F.when(~limits.are_failed(), decision_list.first_matching_rule(rules))
    verdicts = statistics.withColumns(
        {"base_failed": limits.are_failed(), "rule": rule}
    )
    return verdicts.withColumn("kept", ~F.col("base_failed") & F.isnull("rule"))


def drop_low_quality_documents(
    docs: DataFrame, rules: Sequence[Rule], limits: BaseLimits = BaseLimits()
) -> DataFrame:
    """The rows of `docs`, with all their columns, that `judge` keeps.

    Each row is judged by its own whole text, so copies share one fate. Null and empty texts go for having
    too few words, and an empty table stays empty.
    """
    statistics = _with_statistics(
        docs.select(F.struct("*").alias("row"), text_or_empty(docs).alias("text")),
        "row",
    )
    # A filter would be pushed below the statistics, and would split the text again for each of them.
    return apply_quality_rules(statistics, rules, limits).select(
        F.inline(F.when(F.col("kept"), F.array("row")))
    )


def _with_statistics(texts: DataFrame, carried: str) -> DataFrame:
    lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN)
    ).alias("lines")
    pieces = texts.select(
        carried,
        "text",
        F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0).alias("words"),
    )
    pieces = pieces.select("*", lines, _sorted_windows(F.col("words")).alias("windows"))
    pieces = pieces.select(
        "*", _repeated_window_starts(F.col("windows")).alias("starts")
    )
    counts = {
        "n_words": F.size("words"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "word_chars": F.length(F.array_join("words", "")),
        **{
            name: F.regexp_count("text", F.lit(f"[{members}]"))
            for name, members in _CHARACTER_CLASSES.items()
        },
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_covered_words(F.col("starts")),
    }
    counted = pieces.select(
        carried, *(count.cast("long").alias(name) for name, count in counts.items())
    )
    ratios = {
        name: F.coalesce(F.try_divide(*parts), F.lit(0.0))
        for name, parts in _RATIOS.items()
    }
    return counted.withColumns(ratios)


def _sorted_windows(words: Column) -> Column:
    """Every window as its words and then its start, in fields named by number. Equal windows become neighbours."""
    count = F.size(words) - (_WINDOW_WORDS - 1)
    fields = [
        *(F.slice(words, shift + 1, count) for shift in range(_WINDOW_WORDS)),
        F.sequence(F.lit(1), count),
    ]
    return F.when(count > 0, F.sort_array(F.arrays_zip(*fields))).otherwise(F.array())


def _repeated_window_starts(windows: Column) -> Column:
    """The rising starts of the sorted windows that equal a neighbour."""

    def is_equal(window: Column, other: Column) -> Column:
        return (
            (window["2"] == other["2"])
            & (window["1"] == other["1"])
            & (window["0"] == other["0"])
        )

    def is_repeated(window: Column, place: Column) -> Column:
        return is_equal(window, F.get(windows, place - 1)) | is_equal(
            window, F.get(windows, place + 1)
        )

    return F.sort_array(F.filter(windows, is_repeated)[str(_WINDOW_WORDS)])


def _count_covered_words(starts: Column) -> Column:
    """A window adds the words up to the next one's start, and at most its own. `least` ignores the last one's null."""
    shares = F.transform(
        starts,
        lambda start, place: F.least(
            F.get(starts, place + 1) - start, F.lit(_WINDOW_WORDS)
        ),
    )
    return F.aggregate(shares, F.lit(0), lambda total, share: total + share)
