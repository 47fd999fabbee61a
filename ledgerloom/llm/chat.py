"""Conversations as training windows within a token budget, in built-in functions only.

Prefix sums of the turns' tokens choose spans of whole turns. A later window keeps the system turn and repeats a
little history, and its loss mask leaves out what it repeats, so every assistant text is learned exactly once.

An ordinary conversation is shuffled once. A very long one is first sorted over many tasks and cut into sections,
each formatted on its own, so nothing ever gathers more than one section of it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_min,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    greatest,
    isnull,
    least,
    length,
    lit,
    posexplode,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from ledgerloom.functions.expressions import alias_columns
from ledgerloom.llm import chat_template
from ledgerloom.operators.lookup import look_up
from ledgerloom.operators.ordering import with_global_row_number
from ledgerloom.sources.scratch import stage

# The three marks and the role of a turn, and the pieces by which a text's tokens are estimated.
_TEMPLATE_TOKENS = 4
_TOKEN_ESTIMATE_PATTERN = r"[\p{L}\p{N}]{1,4}|\S"


@dataclass(frozen=True)
class WindowLimits:
    """The most tokens in a window, the most turns and tokens that it repeats, and the most turns in a section."""

    max_tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 512

    def __post_init__(self) -> None:
        if not 0 <= self.history_turns < self.section_turns:
            raise ValueError(
                "history_turns must be at least 0 and less than section_turns"
            )


def format_conversations(
    turns: DataFrame,
    budget: WindowLimits = WindowLimits(),
    tokens_col: str | None = None,
) -> DataFrame:
    """One row per window, from rows of ``conv_id, turn, role, text``.

    A window is ``conv_id, section, window``, both counted from 0, of ``n_sections``. It has the formatted ``text``,
    its ``n_tokens``, the number of ``repeated_turns`` that it begins with, and ``loss_spans``: the ``start`` and
    ``length``, in code points, of each assistant text that is new in it.

    ``tokens_col`` names the texts' token counts, which are otherwise estimated. No turn is cut or dropped: one that
    does not fit beside the system turn gets a window without history that is ``over_budget``. Null roles and texts
    are empty, and null ids are one conversation. Rows are ordered by turn, nulls last, then by role and text, and a
    repeated row is a turn of its own. The system turn is a conversation's first, if it has that role.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    given_tokens = coalesce(tokens_col, lit(0)) if tokens_col else lit(None)
    rows = turns.select(
        *alias_columns(
            conversation=struct("conv_id"),
            order=struct(isnull("turn").alias("last"), "turn"),
        ),
        *alias_columns(
            role=coalesce("role", lit("")), text=text, tokens=given_tokens.cast("long")
        ),
    )
    # Tokens are estimated after the rows are placed in sections, because placing them reads them several times.
    tokens = (
        coalesce("tokens", regexp_count("text", lit(_TOKEN_ESTIMATE_PATTERN)))
        + _TEMPLATE_TOKENS
    )
    turn = struct("order", "role", "text", tokens.alias("tokens"), "is_new", "opens")
    placed = _assign_sections(rows, budget).withColumn(
        "conv_id", col("conversation.conv_id")
    )
    by_section = placed.groupBy("conv_id", "section", "n_sections")
    sections = by_section.agg(
        sort_array(collect_list(turn)).alias("turns")
    ).withColumns(
        {
            "before": _prefix_sums(col("turns.tokens")),
            "has_system": (col("turns")[0]["role"] == "system")
            & col("turns")[0]["opens"],
        }
    )
    return _render_windows(
        sections.select("*", posexplode(_window_spans(budget)).alias("window", "span")),
        budget,
    )


def _assign_sections(rows: DataFrame, budget: WindowLimits) -> DataFrame:
    """Each row in its own ``section``, where it ``is_new``, and in those that need it as history or system turn."""
    lengths = rows.groupBy("conversation").count()
    long_ones = stage(
        lengths.filter(col("count") > budget.section_turns), "long-conversations"
    )
    short, long = (
        look_up(rows, long_ones, "conversation", ["order", "text"], how)
        for how in ("left_anti", "inner")
    )
    whole = short.selectExpr(
        "*", "true AS opens", "1L AS n_sections", "0L AS section", "true AS is_new"
    )

    ranked = with_global_row_number(
        long, "position", ["conversation", "order", "role", "text", "tokens"]
    )
    starts = stage(
        ranked.groupBy("conversation").agg(F.min("position").alias("start")),
        "conversation-starts",
    )
    placed = look_up(ranked, starts, "conversation", ["position"], "inner").selectExpr(
        "*",
        "position = start AS opens",
        f"(position - start) DIV {budget.section_turns} AS home",
        f"least(position - start + {budget.history_turns}, count - 1) DIV {budget.section_turns} AS reach",
        f"(count - 1) DIV {budget.section_turns} + 1 AS n_sections",
    )
    last = when(
        col("opens") & (col("role") == "system"), col("n_sections") - 1
    ).otherwise(col("reach"))
    copies = placed.withColumn("section", explode(sequence("home", last)))
    return whole.union(
        copies.withColumn("is_new", col("section") == col("home")).select(
            *whole.columns
        )
    )


def _prefix_sums(values: Column) -> Column:
    """An array whose element ``i`` is the sum of the first ``i`` values."""
    start = array(lit(0)).cast("array<long>")
    return aggregate(
        values,
        start,
        lambda sums, value: concat(sums, array(element_at(sums, -1) + value)),
    )


def _window_token_count(start: Column, last: Column) -> Column:
    before = col("before")
    return (
        before[last + 1]
        - before[start]
        + when(col("has_system") & (start > 0), before[1]).otherwise(0)
    )


def _window_spans(budget: WindowLimits) -> Column:
    """A section's windows, as the indexes of the turn at the ``start``, the ``first`` new one and the ``last``."""
    before = col("before")
    after_system = col("has_system").cast("int")

    def history_start(turn: Column) -> Column:
        def fits(start: Column) -> Column:
            within_history = before[turn] - before[start] <= budget.history_tokens
            return within_history & (
                _window_token_count(start, turn) <= budget.max_tokens
            )

        earliest = least(greatest(turn - budget.history_turns, after_system), turn)
        return coalesce(array_min(F.filter(sequence(earliest, turn), fits)), turn)

    def add(spans: Column, turn: Column) -> Column:
        current = try_element_at(spans, lit(-1))
        fits = (_window_token_count(current["start"], turn) <= budget.max_tokens) | (
            current["last"] < after_system
        )
        extended = array_append(
            F.slice(spans, 1, size(spans) - 1), current.withField("last", turn)
        )
        opened = array_append(
            spans,
            struct(*alias_columns(start=history_start(turn), first=turn, last=turn)),
        )
        return when(fits, extended).otherwise(opened)

    new_turns = F.filter(
        sequence(lit(0), size("turns") - 1), lambda turn: col("turns")[turn]["is_new"]
    )
    return aggregate(
        new_turns, array().cast("array<struct<start:int,first:int,last:int>>"), add
    )


def _render_windows(windows: DataFrame, budget: WindowLimits) -> DataFrame:
    start, first, last = (col("span")[name] for name in ("start", "first", "last"))

    def written(index: Column) -> Column:
        turn = col("turns")[index]
        is_target = (index >= first) & (turn["role"] == "assistant")
        head = chat_template.role_header(turn["role"])
        body = chat_template.escape(turn["text"])
        return struct(*alias_columns(head=head, body=body, is_target=is_target))

    def loss_span(turn: Column, offset: Column) -> Column:
        span = alias_columns(
            start=(offset + length(turn["head"])).cast("int"),
            length=length(turn["body"]),
        )
        return when(turn["is_target"], struct(*span))

    shown = array_union(
        array(when(col("has_system"), 0).otherwise(start)), sequence(start, last)
    )
    windows = windows.withColumn("shown", transform(shown, written))
    pieces = transform(
        "shown", lambda turn: concat(turn["head"], turn["body"], lit(chat_template.END))
    )
    offsets = _prefix_sums(transform(pieces, lambda piece: length(piece)))
    return windows.select(
        "conv_id",
        "section",
        "n_sections",
        "window",
        array_join(pieces, "").alias("text"),
        _window_token_count(start, last).alias("n_tokens"),
        (_window_token_count(start, last) > budget.max_tokens).alias("over_budget"),
        (size("shown") - (last - first + 1)).alias("repeated_turns"),
        array_compact(zip_with("shown", offsets, loss_span)).alias("loss_spans"),
    )
