"""Scoring heuristics for detecting header rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_position,
    lower,
    regexp_replace,
    size,
    transform,
    try_element_at,
    upper,
)

from ledgerloom.functions.expressions import evaluate_once, typed_literal
from ledgerloom.functions.periods import MONTH_NAMES
from ledgerloom.functions.text import trimmed

ACCOUNT = "ACCOUNT"
LINE_ITEM = "LINEITEM"
TOTAL = "TOTAL"
MONTHS = tuple(name.upper() for name in MONTH_NAMES)

# Weight of each column in the statement header score. Each month cell adds 1.
HEADER_WEIGHTS = {ACCOUNT: 4, LINE_ITEM: 4, TOTAL: 2}

# Keywords found in the column names of dimension and fact tables.
TABLE_KEYWORDS = (
    "account",
    "scenario",
    "amount",
    "month",
    "monthend",
    "monthenddate",
    "date",
    "year",
    "quarter",
    "department",
    "product",
    "entity",
)


def header_word(cell: Column) -> Column:
    """Normalize a cell for header matching: trim, uppercase and standardize variants of ``Line Item(s)``."""
    return regexp_replace(
        upper(trimmed(cell)), r"^L *I *N *E *I *T *E *M *S?\z", LINE_ITEM
    )


def parse_month_number(word: Column) -> Column:
    """Return the month number (1-12) of a normalized header word, or null if it is not a month."""
    return try_element_at(
        typed_literal(
            {month: n for n, month in enumerate(MONTHS, 1)}, "map<string,int>"
        ),
        word,
    )


def index_of(words: Column, word: Column | str) -> Column:
    """Return the first zero-based index of ``word`` in ``words``, or -1 if absent (``F.get`` returns null for -1)."""
    return (array_position(words, word) - 1).cast("int")


def header_score(cells: Column) -> Column:
    """Score a row as a statement header. A full header (account, line item, twelve months and total) scores 22."""

    def compute_score(words: Column) -> Column:
        score = size(F.filter(words, lambda word: word.isin(*MONTHS)))
        for word, weight in HEADER_WEIGHTS.items():
            score += array_contains(words, word).cast("int") * weight
        return score

    # Filter out amounts before normalizing. They start with a digit or with punctuation that sorts just before digits.
    text_cells = F.filter(cells, lambda cell: (cell < "!") | (cell >= "A"))
    return evaluate_once(transform(text_cells, header_word), compute_score)


def keyword_count(cells: Column) -> Column:
    """Count the distinct :data:`TABLE_KEYWORDS` that occur as case-insensitive substrings of the row's cells."""
    keywords = typed_literal(TABLE_KEYWORDS, "array<string>")
    row_text = lower(array_join(cells, "|"))
    return evaluate_once(
        row_text,
        lambda text: size(F.filter(keywords, lambda keyword: text.contains(keyword))),
    )
