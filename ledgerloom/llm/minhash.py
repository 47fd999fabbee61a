"""Compact document fingerprints that estimate the Jaccard similarity of word shingles.

One-permutation MinHash (Li, Owen and Zhang, 2012) hashes each shingle once and keeps the minimum hash in each bin.
Empty bins are filled by optimal densification (Shrivastava, 2017), and only the lowest bits of each bin are stored
(Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    bit_count,
    greatest,
    isnotnull,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    when,
    zip_with,
)

from ledgerloom.llm.hamming import bitmask
from ledgerloom.llm.texts import shingle_hashes, to_utf8_bytes

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class MinHasher:
    """Computes and compares fingerprints of ``bins`` values of ``bits`` bits each, packed into an array of longs.

    With the defaults, a fingerprint takes 128 bytes and similarity estimates have a standard error of about 0.03.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and the bins must fill whole longs"
            )

    def add_fingerprints(
        self,
        docs_df: DataFrame,
        text_col: str = "text",
        output_col: str = "fingerprint",
    ) -> DataFrame:
        """Add the fingerprint of each row's full text. Duplicate rows are preserved and no shuffle is needed.

        Texts with the same shingles have the same fingerprint. A text shorter than a shingle is a single shingle.
        Null, empty and blank texts share one fingerprint, which is dissimilar to that of any other text.
        """
        probe_ranks = _densification_probe_ranks(self.bins)

        @arrow_udf("array<long>")
        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self._sketch(text, probe_ranks) for text in texts.to_pylist()],
                pa.list_(pa.int64()),
            )

        return docs_df.withColumn(
            output_col, compute_fingerprints(to_utf8_bytes(text_col))
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two fingerprints, from 0 to 1. Returns null if either is null.

        The stored bits of two different minima collide with probability ``1 / 2 ** bits``, which is corrected for.
        """

        def add_differing_bins(acc: Column, diff_bits: Column) -> Column:
            for step in range(self.bits.bit_length() - 1):
                diff_bits = diff_bits.bitwiseOR(
                    shiftrightunsigned(diff_bits, 1 << step)
                )
            return acc + bit_count(
                diff_bits.bitwiseAND(bitmask(range(0, 64, self.bits)))
            )

        differing_bins = aggregate(
            zip_with(left, right, lambda a, b: a.bitwiseXOR(b)),
            lit(0),
            add_differing_bins,
        )
        estimate = 1 - differing_bins / (self.bins * (1 - 0.5**self.bits))
        return when(isnotnull(left) & isnotnull(right), greatest(estimate, lit(0.0)))

    def _sketch(self, text: bytes, probe_ranks: np.ndarray) -> np.ndarray:
        minima = np.full(self.bins, _EMPTY_BIN, np.uint64)
        for hashes in shingle_hashes(text, self.shingle_words):
            np.minimum.at(
                minima, ((hashes >> 32) * self.bins >> 32).astype(np.intp), hashes
            )
        empty_bins = np.flatnonzero(minima == _EMPTY_BIN)
        filled_bins = np.flatnonzero(minima != _EMPTY_BIN)
        source_bins = (
            filled_bins[probe_ranks[empty_bins][:, filled_bins].argmin(axis=1)]
            if len(filled_bins)
            else empty_bins
        )
        # Rehash each copied minimum with its new bin index, so one collision does not repeat in every copy.
        minima[empty_bins] = _splitmix64_mix(
            minima[source_bins] + empty_bins.astype(np.uint64)
        )
        lowest_bits = (minima & ((1 << self.bits) - 1)).reshape(-1, 64 // self.bits)
        return np.bitwise_or.reduce(
            lowest_bits << np.arange(0, 64, self.bits, np.uint64), axis=1
        ).view(np.int64)


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hex string."""
    return lower(
        array_join(
            transform(fingerprint, lambda packed: lpad(F.hex(packed), 16, "0")), ""
        )
    )


def _densification_probe_ranks(num_bins: int) -> np.ndarray:
    """Return a matrix whose ``[i, j]`` entry is the attempt at which bin ``i`` first probes bin ``j``.

    Each bin has its own pseudorandom probe sequence, which is the same for all documents. An empty bin copies the
    first non-empty bin in its sequence.
    """
    unvisited = np.iinfo(np.int32).max
    bin_indices = np.arange(num_bins, dtype=np.uint64)
    probe_ranks = np.full((num_bins, num_bins), unvisited, np.int32)
    num_unvisited = num_bins * num_bins
    for attempt in count():
        probed_bins = _splitmix64_mix((bin_indices << 32) + attempt) % num_bins
        is_first_visit = probe_ranks[bin_indices, probed_bins] == unvisited
        probe_ranks[bin_indices[is_first_visit], probed_bins[is_first_visit]] = attempt
        num_unvisited -= is_first_visit.sum()
        if not num_unvisited:
            return probe_ranks


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
