"""Finding benchmark items in documents, also where their numbers, names and units have been changed.

Items and documents are reduced to templates, and windows of template tokens are joined by hash. Windows
that place an item at the same offset in a document form one match. A match counts if it is long enough
and fills the slots consistently: where the item repeats a value, so does the document, and different
names stay different. Everything runs as built-in expressions, and no text is shuffled.

A value may change its number of tokens, as from "12" to "twenty five". Templates are therefore also matched
in a collapsed form, in which each run of placeholders of one type is a single slot.

A copy in lower or upper case does not show which of its words are names. An item's window that has names is
therefore also found by an anchor, three of its other tokens in a row, and then takes any word in a name's place.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from answercast.columns import require_columns
from answercast.llm.documents import document_key, id_and_text, text_or_empty
from answercast.llm.expressions import index_range, make_struct
from answercast.llm.staging import bitmap_prefilter, store, anti_join
from answercast.llm.templates import NAME, PLACEHOLDERS, template_token, tokenize
from answercast.operators.skew import skew_safe_join

_WINDOW_COLUMNS = ("span", "tokens", "bounds")
_ANCHOR_TOKENS = 3
# What a window is hashed by.
_BY_TEMPLATE, _BY_WORDS, _BY_ANCHOR = range(3)


@dataclass(frozen=True)
class MatchSettings:
    """What counts as a leak. Lengths are in tokens."""

    window: int = 8
    # A match must cover this much of an item, or all of a shorter item.
    min_covered: int = 13
    # Shorter items would fit everyday phrases, and are found only whole and word for word.
    min_item_tokens: int = 5
    # The share of slot assignments that must agree with each other, unless enough windows match word for word.
    min_consistency: float = 0.8
    # A match with fewer words outside its slots would fit any list of names or numbers, and must be word for word.
    min_words: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.min_item_tokens <= self.window <= self.min_covered:
            raise ValueError(
                "min_item_tokens, window and min_covered must be positive and in rising order"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """One row per place where a document holds an item of `benchmark` (`item_id`, `text`).

    It has the document's `key`, the `item_id`, the `first_token` of the match (from 0), the tokens
    `covered` of `item_tokens`, the slots' `consistency`, and how many were `changed`. Null and empty
    texts match nothing, and texts of any length are searched whole. Repeated rows count once.

    Every item that has a token is looked for. One that is shorter than `min_covered` needs two values to be found
    with other values: changing its only one makes another question.
    """
    rows = id_and_text(docs)
    index = store(_build_item_windows(benchmark, settings))
    widths = [width for (width,) in index.select("width").distinct().collect()] or [
        settings.window
    ]
    templated = _with_template(rows.select(document_key(rows).alias("key"), "text"))
    windows = _hash_windows(
        templated.withColumn("width", F.explode(F.lit(widths))), widths
    )
    suspects = _trim_to_window(
        _expand_anchor_windows(bitmap_prefilter(windows, index, "hash"), settings)
    )
    suspects = store(suspects.select("key", "hash", "start", "lead", *_WINDOW_COLUMNS))

    def slot(template: Column, place: Column) -> Column:
        was = F.col("item_values")[place]
        now = F.col("values")[place]
        return F.when(
            template.isin(*PLACEHOLDERS), make_struct(kind=template, was=was, now=now)
        )

    hits = _align_anchor_hits(
        skew_safe_join(suspects, index, "hash", "inner")
    ).withColumn("values", _window_values())
    hits = hits.withColumn("slots", F.array_compact(F.transform("template", slot)))
    is_verbatim = F.forall("slots", lambda each: each["was"] == each["now"])
    words = F.transform(
        "template",
        lambda token, place: F.when(~token.isin(*PLACEHOLDERS), F.col("start") + place),
    )
    offset = (F.col("start") - F.col("item_start")).alias("offset")
    has_run = F.greatest(
        F.size("tokens"), F.col("item_span.last") - F.col("item_span.first") + 1
    ) > F.col("width")
    # A group has one hit per window of its item, and reading, however long or often repeated the document is.
    matches = hits.groupBy(
        "key", "item_id", "item_hash", "item_tokens", "is_collapsed", offset
    ).agg(
        F.min("span.first").alias("first_token"),
        F.max("span.last").alias("last_token"),
        F.collect_set("item_span").alias("spans"),
        F.collect_set(F.when(is_verbatim, F.col("item_span"))).alias("verbatim_spans"),
        F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"),
        F.size(
            F.array_distinct(F.flatten(F.collect_set(F.array_compact(words))))
        ).alias("words"),
        F.bool_or(has_run).alias("has_run"),
    )
    # Without a run, a collapsed match is only a part of the plain one, and could lack its conflicts.
    matches = matches.filter(F.col("has_run") | ~F.col("is_collapsed"))
    needed = F.least("item_tokens", F.lit(settings.min_covered))
    measured = matches.withColumns(
        {
            "covered": _count_covered_tokens("spans"),
            "consistency": _slot_consistency(F.col("slots")),
        }
    )
    fits_template = (F.col("consistency") >= settings.min_consistency) & (
        F.col("words") >= settings.min_words
    )
    tokens = F.col("item_tokens")
    values = F.size(F.array_distinct("slots.was"))
    may_vary = (tokens >= settings.min_covered) | (
        (tokens >= settings.min_item_tokens) & (values > 1)
    )
    is_copy = (may_vary & fits_template) | (
        _count_covered_tokens("verbatim_spans") >= needed
    )
    return _resolve_overlapping_matches(
        measured.filter((F.col("covered") >= needed) & is_copy)
    ).select(
        "key",
        "item_id",
        "first_token",
        "covered",
        "item_tokens",
        "consistency",
        F.size(F.filter("slots", lambda each: each["was"] != each["now"])).alias(
            "changed"
        ),
    )


def flag_documents(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """One row per input row: `doc_id`, whether it is `contaminated`, by which `item_ids`, and how.

    `item_share` is the largest share of an item that one match covers, and `reparameterised` says
    whether any slot was changed. An empty benchmark flags nothing; an item with a null id flags
    documents without being listed. Null or repeated ids pass through, and other columns are ignored.
    """
    leaks = (
        find_leaks(docs, benchmark, settings)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max(F.col("covered") / F.col("item_tokens")).alias("item_share"),
            F.bool_or(F.col("changed") > 0).alias("reparameterised"),
        )
    )
    return (
        docs.select(document_key(docs).alias("key"))
        .join(leaks, "key", "left")
        .select(
            "key.doc_id",
            F.col("item_ids").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("item_share", F.lit(0.0)).alias("item_share"),
            F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """The rows of `docs`, with all their columns, that hold no item of `benchmark`.

    Null and empty texts stay, texts of any length are searched whole, and repeated rows share one fate.
    """
    return anti_join(
        docs, document_key(docs), find_leaks(docs, benchmark, settings).select("key")
    )


def _build_item_windows(benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    """Every item is also read in lower case, which is how a copy that has lost its capitals templates."""
    require_columns(benchmark, ["item_id", "text"], "the benchmark")
    text = text_or_empty(benchmark)
    readings = F.explode(F.array(text, F.lower(text))).alias("text")
    items = _with_template(
        benchmark.select(
            "item_id", F.xxhash64(text).alias("item_hash"), readings
        ).distinct()
    )
    items = items.withColumn("item_tokens", F.size("tokens"))
    size = F.size("template")
    is_short = size < settings.min_item_tokens
    items = items.filter((size > 0) & ~(is_short & F.col("is_collapsed")))
    windows = _hash_windows(
        items.withColumn("width", F.least(size, F.lit(settings.window))),
        range(1, settings.window + 1),
    )
    # The template of a short item that is mostly slots would meet every name or number, to no purpose.
    is_bare = is_short & (
        2 * F.size(F.filter("template", lambda token: token.startswith("<"))) > size
    )
    windows = windows.filter(
        (F.col("hashed_by") == _BY_WORDS)
        | ((F.col("hashed_by") == _BY_TEMPLATE) & ~is_bare)
    )
    windows = _trim_to_window(windows).select(
        "hash",
        "item_id",
        "item_hash",
        "item_tokens",
        "is_collapsed",
        "width",
        F.col("start").alias("item_start"),
        F.col("span").alias("item_span"),
        F.slice("template", F.col("start") + 1, F.col("width")).alias("template"),
        _window_values().alias("item_values"),
    )
    return windows.unionByName(
        _hash_by_anchor(windows), allowMissingColumns=True
    ).distinct()


def _hash_by_anchor(windows: DataFrame) -> DataFrame:
    """An item's windows that have names, hashed by their longest anchor, which begins at their token `anchor`."""
    template = F.col("template")

    def candidate(place: Column) -> Column:
        tokens = F.slice(template, place + 1, _ANCHOR_TOKENS)
        words = F.array_join(F.array_except(tokens, F.lit(list(PLACEHOLDERS))), "")
        return F.when(
            ~F.array_contains(tokens, NAME),
            make_struct(length=F.length(words), place=place),
        )

    best = F.array_max(
        F.transform(index_range(F.size(template) - _ANCHOR_TOKENS + 1), candidate)
    )["place"]
    named = windows.filter(
        ~F.col("is_collapsed") & F.array_contains(template, NAME)
    ).withColumn("anchor", best)
    return named.dropna(subset="anchor").withColumn(
        "hash", _anchor_hash(F.col("anchor"))
    )


def _anchor_hash(start: Column) -> Column:
    return F.xxhash64(
        F.lit(_BY_ANCHOR),
        *(F.get("template", start + step) for step in range(_ANCHOR_TOKENS))
    )


def _expand_anchor_windows(windows: DataFrame, settings: MatchSettings) -> DataFrame:
    """Turn a document's anchors into all that a window around them could take in, with `lead` tokens before them."""
    is_anchor = F.col("hashed_by") == _BY_ANCHOR
    spare = max(settings.window - _ANCHOR_TOKENS, 0)
    lead = F.when(is_anchor, F.least("start", F.lit(spare))).otherwise(0)
    width = F.when(is_anchor, lead + _ANCHOR_TOKENS + spare).otherwise(F.col("width"))
    return windows.withColumns(
        {"lead": lead, "start": F.col("start") - lead, "width": width}
    )


def _align_anchor_hits(hits: DataFrame) -> DataFrame:
    """Cut the hits of anchors down to the item's window, and keep those that agree with it except in its names."""
    is_anchor = F.isnotnull("anchor")
    width = F.col("width")
    skipped = F.coalesce(F.col("lead") - F.col("anchor"), F.lit(0))
    start = F.col("start") + skipped
    window = {
        "start": start,
        "tokens": F.slice(
            "tokens",
            F.greatest(skipped, F.lit(0)) + 1,
            F.when(skipped >= 0, width).otherwise(0),
        ),
        "span": make_struct(first=start, last=start + width - 1),
    }
    cut = hits.withColumns(
        {
            name: F.when(is_anchor, value).otherwise(F.col(name))
            for name, value in window.items()
        }
    )

    def agrees(token: Column, expected: Column) -> Column:
        return token.isNotNull() & (
            (expected == NAME) | (template_token(token) == expected)
        )

    return cut.filter(
        ~is_anchor | F.array_min(F.zip_with("tokens", "template", agrees))
    )


def _with_template(rows: DataFrame) -> DataFrame:
    """Replace `text` by its `tokens` and their `template`, in a row that `is_collapsed` and one that is not.

    Entry i of a collapsed template stands for the tokens from `bounds[i]` up to `bounds[i + 1]`.
    """
    template = F.col("template")
    is_collapsed = F.col("is_collapsed")

    def begins_entry(token: Column, place: Column) -> Column:
        return ~(token.startswith("<") & token.eqNullSafe(F.get(template, place - 1)))

    starts = F.filter(
        index_range(F.size(template)),
        lambda place: begins_entry(template[place], place),
    )
    form = make_struct(
        bounds=F.when(is_collapsed, F.concat(starts, F.array(F.size(template)))),
        entries=F.when(is_collapsed, F.filter(template, begins_entry)).otherwise(
            template
        ),
    )
    tokenized = rows.withColumn(
        "tokens", F.explode(F.array(tokenize(F.col("text"))))
    ).drop("text")
    templated = tokenized.withColumn(
        "template", F.explode(F.array(F.transform("tokens", template_token)))
    )
    both = templated.withColumn("is_collapsed", F.explode(F.lit([False, True])))
    return (
        both.select("*", F.inline(F.array(form)))
        .drop("template")
        .withColumnRenamed("entries", "template")
    )


def _hash_windows(rows: DataFrame, widths: Sequence[int]) -> DataFrame:
    """The `start` and template `hash` of every window of each row's `width`, which is one of `widths`.

    A window that is mostly slots comes a second time, `hashed_by` its own words. That finds a copy whose
    words look like names only because it has gained capitals. The rows of the first width also give every anchor.
    """
    hashed_by = F.col("hashed_by")

    def window_hash(width: int) -> Column:
        template = [F.get("template", F.col("start") + step) for step in range(width)]
        tokens = [F.get("tokens", F.col("start") + step) for step in range(width)]
        is_slot = [token.startswith("<") for token in template]
        # Most windows have no slot in their first half, and need not be counted.
        slots = F.when(
            reduce(or_, is_slot[: (width + 1) // 2]),
            sum(flag.cast("int") for flag in is_slot),
        )
        by_template = F.when(
            hashed_by == _BY_TEMPLATE, F.xxhash64("is_collapsed", *template)
        )
        return by_template.when(
            2 * slots > width, F.xxhash64("is_collapsed", *map(F.lower, tokens))
        )

    is_anchor = hashed_by == _BY_ANCHOR
    each = rows.withColumn(
        "hashed_by", F.explode(F.lit([_BY_TEMPLATE, _BY_WORDS, _BY_ANCHOR]))
    )
    each = each.filter((hashed_by == _BY_TEMPLATE) | ~F.col("is_collapsed"))
    each = each.filter(~is_anchor | (F.col("width") == widths[0]))
    taken = F.when(is_anchor, _ANCHOR_TOKENS).otherwise(F.col("width"))
    started = each.withColumn(
        "start", F.explode(index_range(F.size("template") - taken + 1))
    )
    by_width = F.coalesce(
        *(F.when(F.col("width") == width, window_hash(width)) for width in widths)
    )
    hashed = F.when(is_anchor, _anchor_hash(F.col("start"))).otherwise(by_width)
    return started.withColumn("hash", F.explode(F.array(hashed))).filter(
        F.col("hash").isNotNull()
    )


def _trim_to_window(windows: DataFrame) -> DataFrame:
    """Keep only the window's `tokens` and `bounds`, and add its `span`: the numbers of its first and last token."""
    start, width = F.col("start"), F.col("width")
    first, end = (
        F.coalesce(F.get("bounds", entry), entry) for entry in (start, start + width)
    )
    tokens = F.slice("tokens", first + 1, end - first)
    bounds = F.slice("bounds", start + 1, width + 1)
    return windows.withColumns(
        {
            "span": make_struct(first=first, last=end - 1),
            "tokens": tokens,
            "bounds": bounds,
        }
    )


def _window_values() -> Column:
    """What each entry of a cut window stands for, in lower case."""
    bounds = F.col("bounds")

    def run(entry: Column) -> Column:
        return F.array_join(
            F.slice(
                "tokens",
                bounds[entry] - bounds[0] + 1,
                bounds[entry + 1] - bounds[entry],
            ),
            " ",
        )

    runs = F.transform(index_range(F.size(bounds) - 1), run)
    return F.transform(
        F.when(bounds.isNull(), F.col("tokens")).otherwise(runs), F.lower
    )


def _count_covered_tokens(spans: str) -> Column:
    """The number of tokens in these spans."""
    windows = F.transform(spans, lambda span: F.sequence(span["first"], span["last"]))
    return F.size(F.array_distinct(F.flatten(windows)))


def _resolve_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Of an item's overlapping matches, keep those that cover most, and at a tie those that are not collapsed."""
    item = "key", "item_id", "item_hash"
    in_order = Window.partitionBy(*item).orderBy("first_token")
    reached = F.max("last_token").over(
        in_order.rangeBetween(Window.unboundedPreceding, -1)
    )
    marked = matches.withColumn(
        "is_apart", F.col("first_token") > F.coalesce(reached, F.lit(-1))
    )
    placed = marked.withColumn("place", F.count_if("is_apart").over(in_order))
    merit = 2 * F.col("covered") - F.col("is_collapsed").cast("int")
    return placed.withColumn(
        "is_best", merit == F.max(merit).over(Window.partitionBy(*item, "place"))
    ).filter("is_best")


def _slot_consistency(all_slots: Column) -> Column:
    """1 if each of the item's values became one value and no two names became the same; less with every conflict.

    A run at the edge of a match may take in its neighbours, so a value that only lengthens another is no conflict.
    """

    def lengthens(one: Column, other: Column) -> Column:
        head = F.concat(other["now"], F.lit(" "))
        tail = F.concat(F.lit(" "), other["now"])
        return (one["was"] == other["was"]) & (
            one["now"].startswith(head) | one["now"].endswith(tail)
        )

    slots = F.filter(
        all_slots, lambda one: ~F.exists(all_slots, lambda other: lengthens(one, other))
    )
    names = F.filter(slots, lambda each: each["kind"] == NAME)
    split_values = F.size(slots) - F.size(F.array_distinct(slots["was"]))
    merged_names = F.size(names) - F.size(F.array_distinct(names["now"]))
    return 1 - F.greatest(split_values, merged_names) / F.greatest(
        F.size(slots), F.lit(1)
    )
