"""Hamming distance and bitmask helpers for 64-bit fingerprints, which Spark stores as signed longs."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, col, expr


def hamming_ball_masks(bits: range, radius: int) -> list[int]:
    """Return all XOR masks that flip at most ``radius`` of the given bits, starting with the zero mask."""
    return [
        bitmask(flipped_bits)
        for num_flips in range(radius + 1)
        for flipped_bits in combinations(bits, num_flips)
    ]


def bitmask(bits: range | tuple[int, ...]) -> int:
    """Return the signed long with exactly the given bits set."""
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)


def long_array_literal(values: list[int]) -> Column:
    """Build a literal array of longs."""
    return expr(f"array({', '.join(f'{value}L' for value in values)})")


def hamming_distance(left_col: str, right_col: str) -> Column:
    """Count the bits that differ between two columns."""
    return bit_count(col(left_col).bitwiseXOR(col(right_col)))
