"""String cleanup for manually entered spreadsheet text.

Whitespace always means Unicode whitespace. Spark's ``trim`` only removes ASCII spaces and would leave the
tabs, line breaks and non-breaking spaces that are common in pasted text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    when,
)


def trimmed(text: Column) -> Column:
    """Strip leading and trailing whitespace. Nulls are preserved."""
    return regexp_extract(text, r"(?Us)\S(?:.*\S)?", 0)


def normalized(text: Column) -> Column:
    """Trim the text and replace null with an empty string."""
    return coalesce(trimmed(text), lit(""))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or only whitespace. Returns null for null input."""
    return text.rlike(r"(?U)^\s*+\z")


def trim_to_null(text: Column) -> Column:
    """Trim the text, returning null if the result is empty."""
    return when(~is_blank(text), trimmed(text))


def safe_name(text: Column) -> Column:
    """A name that any file system takes: ``Actual P&L 2024`` becomes ``actual_p_l_2024``."""
    return lower(btrim(regexp_replace(text, "[^A-Za-z0-9]+", "_"), lit("_")))
