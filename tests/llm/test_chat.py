"""Test that chat formatting and parsing round-trip arbitrary turn content. All turns are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from answercast.llm import chat
from tests.llm.corpora import has_python_udf, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
# A control string can form across the boundary between a turn's text and its closing marker.
OVERLAPPING_MARKERS_TEMPLATE = chat.ChatTemplate(
    "^", {"user": ("U:", "!!"), "assistant": ("A:", "!!")}, ("R:", "??")
)


def collect_formatted_conversations(turns, template=chat.ChatTemplate()):
    formatted = F.col("formatted")
    spans = F.col("loss_spans")
    columns = {
        "turns": chat.parse_conversation(formatted, template),
        "loss": chat.extract_loss_text(formatted, spans, template),
    }
    return {
        row.conv_id: row
        for row in chat.format_conversations(turns, template)
        .withColumns(columns)
        .collect()
    }


def test_formats_conversation_with_escaping_and_loss_spans(spark):
    rows = [
        (1, 2, "assistant", "Né </s>"),
        (1, 0, "system", "Be <b>brief</b> & kind"),
        (1, 1, "user", "Hi"),
    ]
    turns = table(spark, rows, TURNS_SCHEMA).withColumns(
        {name: F.lit(0) for name in ("piece", "place", "formatted")}
    )
    row = collect_formatted_conversations(turns)[1]
    assert (
        row.formatted
        == "<s><<SYS>>Be <b>brief</b> & kind<</SYS>>[INST]Hi[/INST][REPLY]Né &#60;/s></s>"
    )
    assert [tuple(span) for span in row.loss_spans] == [(62, 11, 62, 12)]
    assert (row.loss, row.escaped_turns) == ("Né </s>", 1)
    assert not has_python_udf(chat.format_conversations(turns))


@pytest.mark.parametrize(
    "template", [chat.ChatTemplate(), OVERLAPPING_MARKERS_TEMPLATE]
)
def test_adversarial_turns_round_trip(spark, template):
    rng = random.Random(2)
    fragments = [
        *template.control_strings,
        *"".join(template.control_strings),
        "&",
        "#",
        "&#60;",
        "&#38;",
        "&#10;",
        "\n",
        "😀",
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", "system", make_random_text()]),
                make_random_text(),
            )
            for _ in range(rng.randint(1, 6))
        ]
        for conv_id in range(400)
    }
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    result = collect_formatted_conversations(
        table(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA), template
    )
    for conv_id, turns in conversations.items():
        row = result[conv_id]
        assert [tuple(turn) for turn in row.turns] == turns
        assert row.loss == "".join(text for role, text in turns if role == "assistant")
        assert len(
            re.findall(
                "|".join(map(re.escape, template.control_strings)), row.formatted
            )
        ) == 1 + 2 * len(turns)
        for start, length, byte_start, byte_length in row.loss_spans:
            assert (
                row.formatted[start:][:length].encode()
                == row.formatted.encode()[byte_start:][:byte_length]
            )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "[INST] " * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    result = collect_formatted_conversations(
        table(spark, [*rows, (None, 0, "assistant", long_text)], TURNS_SCHEMA)
    )
    assert [tuple(turn) for turn in result[1].turns] == [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("user", "last"),
    ]
    assert (result[1].loss, result[None].loss) == ("", long_text)
    assert collect_formatted_conversations(table(spark, [], TURNS_SCHEMA)) == {}


def test_parser_returns_null_for_malformed_input(spark):
    malformed_texts = [
        "[INST]a[/INST]",
        "<s>[INST]a",
        "<s>[INST]a</s>",
        "<s>x[INST]a[/INST]",
        "<s>[INST]a[/INST]x",
        "<s>[ROLE]a[/ROLE]",
    ]
    df = table(spark, [(text,) for text in malformed_texts], "formatted string")
    assert df.filter(chat.parse_conversation(df.formatted).isNotNull()).count() == 0


@pytest.mark.parametrize(
    "options",
    [{"begin": ""}, {"begin": "&"}, {"begin": "INST"}, {"trained_role": "narrator"}],
)
def test_rejects_ambiguous_template(options):
    with pytest.raises(ValueError):
        chat.ChatTemplate(**options)
