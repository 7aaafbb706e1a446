"""Finding license statements with an ordered list of signature rules, in one pass of built-in expressions.

A text is reduced to its words, so punctuation, line breaks and comment markers do not matter. A rule's
regex runs only on texts that hold one of its keywords. Where detections overlap, priority decides,
and among equals the one that contains the other.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answercast.llm.documents import id_and_text
from answercast.llm.expressions import ascii_lower, nested_literal, let, make_struct
from answercast.llm.license_rules import RULES, Rule

# Digits, small letters and everything beyond ASCII.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_DDL = "number int, label string, keywords array<string>, pattern string, priority int, pinned boolean"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per input row: `doc_id`, `n_words`, the `detections` that stand, their `labels` and a `score`.

    A detection has `first` and `last` word (from 0), `label`, `priority`, `pinned` and the number of its
    `rule`. Labels are distinct and sorted; the score is the highest priority as a share of 100. Null
    and empty texts have no words and score 0. Texts of any length are scanned whole, null or repeated
    ids pass through, other columns are ignored, and an empty table stays empty.
    """
    numbered = [
        asdict(rule) | {"number": n, "pattern": f" ({rule.pattern})(?= )"}
        for n, rule in enumerate(rules)
    ]
    rule_table = nested_literal(numbered, f"array<struct<{_RULE_DDL}>>")
    keywords = nested_literal(
        sorted({keyword for rule in rules for keyword in rule.keywords}),
        "array<string>",
    )

    def scan(words: Column) -> Column:
        def detect(present: Column) -> Column:
            gated = F.filter(
                rule_table, lambda rule: F.arrays_overlap(rule["keywords"], present)
            )
            spaced = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
            per_rule = let(spaced, lambda text: _match_rules(text, gated))
            return F.when(
                F.size(present) > 0, let(per_rule, _resolve_overlaps)
            ).otherwise(F.array())

        detections = let(F.array_intersect(words, keywords), detect)
        return make_struct(n_words=F.size(words).cast("long"), detections=detections)

    words = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(_WORD_PATTERN), 0)
    scanned = id_and_text(docs).select("doc_id", F.inline(F.array(let(words, scan))))
    labels = F.sort_array(F.array_distinct("detections.label"))
    score = F.coalesce(F.array_max("detections.priority"), F.lit(0)) / 100
    return scanned.withColumns({"labels": labels, "score": score})


def _match_rules(text: Column, rules: Column) -> Column:
    """For each rule that matches, the array of its detections.

    Matches are put in angle brackets, which no word holds, and then the bracketed words are counted off.
    """

    def detections(rule: Column) -> Column:
        def spans(marked: Column) -> Column:
            firsts = F.array_compact(
                F.transform(
                    marked, lambda word, place: F.when(word.startswith("<"), place)
                )
            )
            lasts = F.array_compact(
                F.transform(
                    marked, lambda word, place: F.when(word.endswith(">"), place)
                )
            )
            facts = {name: rule[name] for name in ("label", "priority", "pinned")} | {
                "rule": rule["number"]
            }
            return F.zip_with(
                firsts,
                lasts,
                lambda first, last: make_struct(first=first, last=last, **facts),
            )

        return let(
            F.split(
                F.trim(F.regexp_replace(text, rule["pattern"], F.lit(" <$1>"))), " "
            ),
            spans,
        )

    return F.transform(
        F.filter(rules, lambda rule: F.rlike(text, rule["pattern"])), detections
    )


def _resolve_overlaps(per_rule: Column) -> Column:
    """The detections that no other one suppresses, in text order.

    A rule starts at most one match per word. So in text order, overlapping detections are less than
    `reach` places apart, and a text full of licenses is not compared pair by pair.
    """
    found = F.flatten(per_rule)
    longest = F.array_max(
        F.transform(found, lambda detection: detection["last"] - detection["first"] + 1)
    )

    def standing(known: Column) -> Column:
        ordered, reach = known["ordered"], known["reach"]

        def stands(detection: Column, place: Column) -> Column:
            nearby = F.slice(
                ordered, F.greatest(place - reach, F.lit(0)) + 1, 2 * reach + 1
            )
            return detection["pinned"] | ~F.exists(
                nearby, lambda rival: _suppresses(rival, detection)
            )

        return F.filter(ordered, stands)

    return let(
        make_struct(ordered=F.sort_array(found), reach=longest * F.size(per_rule)),
        standing,
    )


def _suppresses(rival: Column, detection: Column) -> Column:
    overlaps = (rival["first"] <= detection["last"]) & (
        detection["first"] <= rival["last"]
    )
    contains = (rival["first"] <= detection["first"]) & (
        detection["last"] <= rival["last"]
    )
    is_longer = rival["last"] - rival["first"] > detection["last"] - detection["first"]
    wins_tie = contains & (is_longer | (rival["rule"] < detection["rule"]))
    lead = rival["priority"] - detection["priority"]
    return overlaps & ((lead > 0) | ((lead == 0) & wins_tie))
