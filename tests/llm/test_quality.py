"""Test text statistics against a Python reference and learned rules on held-out rows. All texts are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from answercast.llm import decision_list, quality, queries, queries_sql
from answercast.llm.decision_list import Condition, Rule
from tests.compare import assert_same_rows, run_sql
from tests.tables import collect_sorted_rows, table

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LABELS_SCHEMA = "doc_id long, quality int"


def compute_reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\v\f")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_random_text(rng, num_words=80):
    return " ".join(
        "".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(num_words)
    )


def test_statistics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "é😀",
        "#",
        "<b>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        " ",
        "\x85",
        "\v",
    ]
    texts = [
        None,
        "",
        " \n \n",
        "a a",
        "a a a",
        "a a a a",
        "x y z q x y z",
        "one\n\none\none\r\n one",
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    texts.append(
        " ".join([make_random_text(rng, 60_000)] * 2 + [make_random_text(rng, 30_000)])
    )
    stats_df = quality.text_statistics(
        table(spark, "doc_id long, text string", enumerate(texts))
    )
    assert collect_sorted_rows(stats_df, "doc_id", *COUNT_COLUMNS) == [
        (n, *compute_reference_counts(text)) for n, text in enumerate(texts)
    ]


def test_recovers_ground_truth_rules_from_noisy_labels(spark):
    def sample_uniform(seed):
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1000)) / 1000

    df = spark.range(8000).select(
        "id", *(sample_uniform(name).alias(name) for name in "abcd")
    )
    true_label = F.expr("a > 0.9 OR (b <= 0.3 AND c > 0.6)")
    train_df = df.filter("id < 6000")
    rules = decision_list.learn_decision_list(
        train_df, list("abcd"), true_label != (sample_uniform("noise") < 0.03)
    )
    learned_conditions = [
        {(condition.feature, condition.is_above) for condition in rule.conditions}
        for rule in rules[:2]
    ]
    assert sorted(learned_conditions, key=len) == [
        {("a", True)},
        {("b", False), ("c", True)},
    ]
    assert (
        df.filter("id >= 6000")
        .filter(decision_list.first_matching_rule(rules).isNotNull() != true_label)
        .count()
        < 30
    )
    assert (
        decision_list.learn_decision_list(
            train_df.repartition(5),
            list("abcd"),
            true_label != (sample_uniform("noise") < 0.03),
        )
        == rules
    )


def test_first_matching_rule_is_returned_as_sql_predicate(spark):
    specific = (Condition("a", True, 5.0), Condition("b", False, 1e-05))
    general = (Condition("a", True, 1.0),)
    rules = [Rule(specific, 9, 0), Rule(general, 5, 1)]
    df = table(
        spark,
        "n int, a double, b double",
        [(0, 6.0, 0.0), (1, 6.0, None), (2, 1.0, 0.0), (3, None, 0.0)],
    )
    matches_df = df.select("n", decision_list.first_matching_rule(rules))
    assert collect_sorted_rows(matches_df) == [
        (0, "a > 5.0 AND b <= 1e-05"),
        (1, "a > 1.0"),
        (2, None),
        (3, None),
    ]
    assert collect_sorted_rows(df.filter(str(rules[0])), "n") == [(0,)]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rng = random.Random(2)
    texts = [
        make_random_text(rng).upper() if doc_id % 4 == 0 else make_random_text(rng)
        for doc_id in range(80)
    ]
    rows = [
        *enumerate(texts),
        (1, texts[1]),
        (None, texts[2]),
        (90, None),
        (91, ""),
        (92, "again and again " * 40),
    ]
    docs_df = table(
        spark,
        "doc_id long, text string, kept string, row int",
        [(*row, "mine", None) for row in rows],
    )
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [
            *((n, int(n % 4 > 0)) for n in range(60)),
            (0, 1),
            (61, None),
            (None, 0),
            (500, 0),
        ],
    )
    filtered_df = quality.drop_low_quality_documents(
        docs_df, quality.learn_rules(quality.text_statistics(docs_df), labels_df)
    )
    assert_same_rows(
        filtered_df,
        docs_df.filter("doc_id IS NULL OR (doc_id < 80 AND doc_id % 4 > 0)"),
    )


def test_only_base_thresholds_apply_without_both_label_classes(spark):
    docs_df = table(
        spark,
        "doc_id long, text string",
        [(n, make_random_text(random.Random(n), 49 + n)) for n in range(3)],
    )
    for labels in [], [(1, 1), (2, 1)], [(1, 0), (2, 0)]:
        assert (
            quality.learn_rules(
                quality.text_statistics(docs_df), table(spark, LABELS_SCHEMA, labels)
            )
            == ()
        )
    assert collect_sorted_rows(
        quality.drop_low_quality_documents(docs_df, ()), "doc_id"
    ) == [(1,), (2,)]
    assert quality.drop_low_quality_documents(docs_df.limit(0), ()).isEmpty()


def test_filter_tokenizes_once_without_python_udf_or_shuffle(spark, small_data, capsys):
    rules = [
        Rule(
            (
                Condition("capital_share", True, 0.5),
                Condition("repeat_word_share", True, 0.1),
            ),
            9,
            0,
        )
    ]
    quality.drop_low_quality_documents(
        queries.read_table(spark, small_data, "documents"), rules
    ).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan
    assert len(re.findall(r"regexp_extract_all\(text#\d+, \[\^", plan)) == 1


def test_quality_verdicts(spark, medium_data):
    verdicts_df = queries.quality_verdicts(spark, medium_data)
    labels_df = queries.read_table(spark, medium_data, "labels")
    expected = run_sql(queries_sql.BASE_TEXT_STATISTICS, medium_data)
    assert_same_rows(verdicts_df.select(*expected.column_names), expected)
    assert verdicts_df.filter("base_failed AND kept").isEmpty()
    held_out_df = verdicts_df.filter("held_out AND NOT base_failed").join(
        labels_df, "doc_id"
    )
    accuracy, positive_rate = held_out_df.selectExpr(
        "avg(int(kept = (quality = 1)))", "avg(quality)"
    ).first()
    assert accuracy > max(0.9, positive_rate)
