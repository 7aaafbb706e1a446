"""Rendering conversations as training text that provably parses back into its turns.

    conversation := begin turn*
    turn         := opening(role) content closing(role)  |  other_opening role newline content other_closing

Each turn is rendered, parsed again and compared with its source. If they differ, its content is
escaped more strongly, until they agree. Text that conflicts with nothing is left exactly as it was.
All of this is done by built-in expressions.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from answercast.columns import require_columns
from answercast.llm.expressions import nested_literal, index_range, let, make_struct

# Nothing is escaped; whole control strings are; every character that could start one is.
VERBATIM, CONTROL_STRINGS, CONTROL_CHARACTERS = range(3)

_ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings: one that begins a conversation, and an opening and a closing one per role.

    A character is escaped as `&#code;`, so an escaped text holds no control string for a tokenizer to find.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(default_factory=_ROLE_MARKERS.copy)
    other_role: tuple[str, str] = ("[ROLE]", "[/ROLE]")
    # The role whose text the loss mask covers.
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if any(
            not marker or re.search("[&#;\n]|^[0-9]", marker)
            for marker in self.control_strings
        ):
            raise ValueError(
                "a control string must not be empty, start with a digit or hold &, #, ; or a line feed"
            )
        if any(one in other for one, other in permutations(self.control_strings, 2)):
            raise ValueError("no control string may be part of another")
        if (
            len(self.closing_of) <= len(self.roles)
            or self.trained_role not in self.roles
        ):
            raise ValueError(
                "every role, the trained one among them, needs an opening of its own"
            )

    @property
    def closing_of(self) -> dict[str, str]:
        """The closing string that belongs to each opening one."""
        return dict([*self.roles.values(), self.other_role])

    @property
    def control_strings(self) -> list[str]:
        """All strings that have a meaning in the grammar."""
        return sorted({self.begin, *chain(*self.roles.values()), *self.other_role})

    @property
    def control_characters(self) -> list[str]:
        """The characters that start a control string."""
        return sorted({marker[0] for marker in self.control_strings})


def render_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """One row per input row: `conv_id`, `turn`, `role`, the turn as `rendered`, and the `level` of its escaping.

    Null roles and texts are empty, nothing is truncated, and other columns are ignored. No shuffle is
    needed, so conversations may be of any length.
    """
    require_columns(
        turns, ["conv_id", "turn", "role", "text"], "the conversation table"
    )
    filled = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    piece = _render_with_minimal_escaping(F.col("role"), F.col("text"), template)
    return turns.select("conv_id", "turn", *filled).select(
        "conv_id", "turn", "role", F.inline(F.array(piece))
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """One row per `conv_id`: the `formatted` text, its `loss_spans`, and the number of `escaped_turns`.

    A span gives `start` (from 0) and `length` of one trained turn's content in code points, and again
    in UTF-8 bytes. Rows are taken by `turn`, nulls last, and ties by role and text; a repeated row is
    a repeated turn. Rows without a `conv_id` form one conversation, and no rows give none. The shuffle
    only lines up what `render_turns` made. A conversation must fit in one value, as it is one in the result.
    """
    rows = render_turns(turns, template)
    rendered, (opening, closing) = (
        F.col("rendered"),
        template.roles[template.trained_role],
    )

    source_text = _parse_turns(rendered, template)[0]["text"]
    in_order = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", source_text
    )
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    span = {}
    for unit, size in (("", F.length), ("byte_", F.octet_length)):
        before = F.sum(size(rendered)).over(so_far) - size(rendered)
        span[f"{unit}start"] = before + size(F.lit(template.begin + opening))
        span[f"{unit}length"] = size(rendered) - size(F.lit(opening + closing))
    loss_span = F.when(F.col("role") == template.trained_role, make_struct(**span))
    placed = rows.withColumns(
        {"place": F.row_number().over(in_order), "loss_span": loss_span}
    )

    pieces = F.sort_array(F.collect_list(F.struct("place", rendered)))["rendered"]
    return placed.groupBy("conv_id").agg(
        F.concat(F.lit(template.begin), F.array_join(pieces, "")).alias("formatted"),
        F.sort_array(F.collect_list("loss_span")).alias("loss_spans"),
        F.count_if(F.col("level") > VERBATIM).alias("escaped_turns"),
    )


def parse_conversation(
    formatted: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """The turns of a formatted conversation as an array of (`role`, `text`); null if it breaks the grammar."""
    turns = _parse_turns(F.substr(formatted, F.lit(len(template.begin) + 1)), template)
    return F.when(formatted.startswith(template.begin), turns)


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """What the loss mask covers, unescaped and with nothing between the spans."""

    def contents(data: Column) -> Column:
        covered = F.transform(
            loss_spans,
            lambda span: F.substring(data, span["byte_start"] + 1, span["byte_length"]),
        )
        return F.transform(
            covered, lambda content: _unescape(content.cast("string"), template)
        )

    return F.array_join(let(formatted.cast("binary"), contents), "")


def _render_with_minimal_escaping(
    role: Column, text: Column, template: ChatTemplate
) -> Column:
    """The turn `rendered` at the lowest `level` of escaping from which the parser recovers it."""
    source = F.array(make_struct(role=role, text=text))

    def attempt(level: int) -> Column:
        def if_faithful(rendered: Column) -> Column:
            return F.when(
                _parse_turns(rendered, template) == source,
                make_struct(rendered=rendered, level=F.lit(level)),
            )

        return let(_render(role, text, template, level), if_faithful)

    attempts = map(attempt, (VERBATIM, CONTROL_STRINGS, CONTROL_CHARACTERS))
    return F.coalesce(
        *attempts,
        F.raise_error(
            "a turn does not survive the round trip; is its text valid UTF-8?"
        ),
    )


def _render(role: Column, text: Column, template: ChatTemplate, level: int) -> Column:
    openings, closings = (
        {name: pair[side] for name, pair in template.roles.items()} for side in (0, 1)
    )
    role_line = F.concat(
        _replace_all(_escape(role, template, level), {"\n": _char_entity("\n")}),
        F.lit("\n"),
    )
    opening = F.coalesce(
        _map_lookup(role, openings), F.concat(F.lit(template.other_role[0]), role_line)
    )
    closing = F.coalesce(_map_lookup(role, closings), F.lit(template.other_role[1]))
    return F.concat(opening, _escape(text, template, level), closing)


def _parse_turns(text: Column, template: ChatTemplate) -> Column:
    """Cut at every control string. They must pair up as openings and closings, with nothing between turns."""
    any_marker = "|".join(map(re.escape, template.control_strings))
    role_of = {opening: role for role, (opening, _) in template.roles.items()}

    def turn(markers: Column, gaps: Column, number: Column) -> Column:
        opening = F.get(markers, 2 * number)
        closing = F.get(markers, 2 * number + 1)
        content = gaps[2 * number + 1]
        is_enclosed = (_map_lookup(opening, template.closing_of) == closing) & (
            gaps[2 * number] == ""
        )
        role = _map_lookup(opening, role_of)
        line_end = F.instr(content, "\n")
        named = _unescape(F.substring_index(content, "\n", 1), template)
        body = F.when(role.isNull(), F.substr(content, line_end + 1)).otherwise(content)
        recovered = make_struct(
            role=F.coalesce(role, named), text=_unescape(body, template)
        )
        return F.when(is_enclosed & (role.isNotNull() | (line_end > 0)), recovered)

    def all_turns(tokens: Column) -> Column:
        markers, gaps = tokens["markers"], tokens["gaps"]
        turns = F.transform(
            index_range(F.ceil(F.size(markers) / 2)),
            lambda number: turn(markers, gaps, number),
        )
        return let(
            turns,
            lambda found: F.when(
                (F.element_at(gaps, -1) == "") & F.forall(found, F.isnotnull), found
            ),
        )

    tokens = make_struct(
        markers=F.regexp_extract_all(text, F.lit(any_marker), 0),
        gaps=F.split(text, any_marker),
    )
    return let(tokens, all_turns)


def _escape(text: Column, template: ChatTemplate, level: int) -> Column:
    if level == VERBATIM:
        return text
    conflicts = (
        template.control_strings
        if level == CONTROL_STRINGS
        else template.control_characters
    )
    return _replace_all(
        text,
        {
            conflict: _char_entity(conflict[0]) + conflict[1:]
            for conflict in ["&#", *conflicts]
        },
    )


def _unescape(text: Column, template: ChatTemplate) -> Column:
    return _replace_all(
        text,
        {
            _char_entity(char): char
            for char in [*template.control_characters, "\n", "&"]
        },
    )


def _char_entity(char: str) -> str:
    return f"&#{ord(char)};"


def _replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    return reduce(
        lambda result, pair: F.replace(result, *map(F.lit, pair)),
        replacements.items(),
        text,
    )


def _map_lookup(key: Column, table: Mapping[str, str]) -> Column:
    return F.try_element_at(nested_literal(table, "map<string, string>"), key)
