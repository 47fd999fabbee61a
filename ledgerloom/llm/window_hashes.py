"""Compute SimHash over sliding word windows, using built-in expressions that Spark compiles into a single loop.

SimHash needs a counter for each of 64 bits. The counters are bit-sliced: column ``digit0`` holds the least significant
bit of all 64, ``digit1`` the next, and so on. Adding a word to every counter then takes a few bitwise operations, and
longer windows reuse the counts of the shorter windows that start at the same position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def with_window_fingerprints(
    window_starts: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Expand each row into one row per window ``size`` that fits at its position, with the window's ``fingerprint``.

    ``window_starts`` has a ``hashes`` array with one long per word, and a zero-based ``position`` in that array. The
    fingerprint is the bitwise majority of the window's hashes. Sizes must be odd to avoid ties.
    """
    output_cols = list(window_starts.columns)
    num_bits = 1
    df = window_starts.selectExpr("*", f"{_word_hash_sql(0)} AS digit0")
    for size in range(1, max(sizes) + 1, 2):
        if size > 1:
            df = df.selectExpr(
                *output_cols,
                *_carry_save_add(
                    num_bits, _word_hash_sql(size - 2), _word_hash_sql(size - 1)
                )[: size.bit_length()],
            )
            num_bits = size.bit_length()
        if size in sizes:
            # explode() starts a new method in the generated code, which keeps methods short enough to be JIT-compiled.
            df = df.selectExpr(
                "*",
                f"explode(array({_exceeds_mask_sql(num_bits, size // 2)})) AS fingerprint{size}",
            )
            output_cols.append(f"fingerprint{size}")
    windows = df.selectExpr(
        *output_cols, f"explode(array({', '.join(map(str, sizes))})) AS size"
    )
    when_clauses = " ".join(f"WHEN {size} THEN fingerprint{size}" for size in sizes)
    valid_windows = windows.filter("position + size <= size(hashes)")
    return valid_windows.selectExpr(
        *window_starts.columns,
        "size",
        f"CASE size {when_clauses} ELSE 0L END AS fingerprint",
    )


def _word_hash_sql(offset: int) -> str:
    return f"coalesce(get(hashes, position + {offset}), 0L)"


def _carry_save_add(num_bits: int, first_hash: str, second_hash: str) -> list[str]:
    """Return SQL for each counter bit after adding two word hashes, followed by the carry-out as a new top bit."""
    sum_exprs = [f"({first_hash} ^ {second_hash}) ^ digit0 AS digit0"]
    carry = (
        f"(({first_hash} & {second_hash}) | (({first_hash} ^ {second_hash}) & digit0))"
    )
    for bit in range(1, num_bits):
        sum_exprs.append(f"digit{bit} ^ {carry} AS digit{bit}")
        carry = f"(digit{bit} & {carry})"
    return [*sum_exprs, f"{carry} AS digit{num_bits}"]


def _exceeds_mask_sql(num_bits: int, threshold: int) -> str:
    """Return SQL for a 64-bit mask of the counters that exceed ``threshold``."""
    mask = "0L"
    for bit in range(num_bits):
        mask = f"(digit{bit} {'&' if threshold >> bit & 1 else '|'} {mask})"
    return mask
