"""Chat template for serializing and parsing turns as ``<|start|>role<|message|>text<|end|>``.

A control string inside a role or text is escaped with a backslash after its first character, so ``</s>`` becomes
``<\\/s>``. If it already has backslashes there, one more is added to keep escaping reversible. Other text is unchanged.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

START = "<|start|>"
MESSAGE = "<|message|>"
END = "<|end|>"

# The prefix of this template's delimiters, plus strings that common tokenizers treat as control tokens.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def escape(text: Column) -> Column:
    """Escape every control string in the text."""
    # Checking for the leading characters is much cheaper than running the regex, and most texts contain none of them.
    may_need_escaping = reduce(
        or_, map(text.contains, sorted({control[0] for control in CONTROL_STRINGS}))
    )
    return when(
        may_need_escaping,
        regexp_replace(text, _control_start_pattern(followed_by=""), r"$0\\"),
    ).otherwise(text)


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    unescaped = regexp_replace(
        text, "(" + _control_start_pattern(followed_by=r"\\") + r")\\", "$1"
    )
    return when(text.contains("\\"), unescaped).otherwise(text)


def role_header(role: Column) -> Column:
    """Build the header that precedes a turn's escaped text."""
    return concat(lit(START), escape(role), lit(MESSAGE))


def parse_turns(formatted_text: Column | str) -> Column:
    """Parse formatted text into an array of unescaped ``role, text`` structs."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, MESSAGE, 1), lit(len(START) + 1))
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(turn, MESSAGE, -1)).alias("text"),
        )

    return transform(
        array_remove(split(formatted_text, re.escape(END)), ""), parse_turn
    )


def extract_spans(formatted_text: Column | str, spans: Column | str) -> Column:
    """Extract the unescaped text of each ``start, length`` span, measured in code points with a zero-based start."""
    return transform(
        spans,
        lambda span: unescape(
            substr(formatted_text, span["start"] + 1, span["length"])
        ),
    )


def _control_start_pattern(followed_by: str) -> str:
    """Build a regex matching a control string's first character, allowing any number of backslashes before the rest."""
    return "|".join(
        rf"{re.escape(control[0])}(?={followed_by}\\*+{re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    )
