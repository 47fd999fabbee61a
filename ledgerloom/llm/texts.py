"""Helpers for processing text columns in Arrow batches while limiting memory overhead on very long texts."""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable, Iterator
from itertools import repeat
from typing import Any, AnyStr
from weakref import WeakMethod

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

_STRETCH = _SLICE_BYTES = 1 << 20
_ASCII_WHITESPACE_PATTERN = re.compile(rb"\s")
_SHINGLE_SEED = 42


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to binary, treating null as empty. Unlike strings, bytes reach Python even if they are invalid UTF-8."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string"), lit("")).cast("binary")


def slice_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Split batches into slices of about 1 MB, for operations whose intermediate data is much larger than the input."""
    for batch in batches:
        rows_per_slice = max(len(batch) * _SLICE_BYTES // max(batch.nbytes, 1), 1)
        yield from (
            batch.slice(start, rows_per_slice)
            for start in range(0, len(batch), rows_per_slice)
        )


def decoded(batch: pa.Array) -> list[str]:
    """Decode a batch of :func:`to_utf8_bytes` values to strings, replacing invalid bytes with U+FFFD."""
    return [text.decode(errors="replace") for text in batch.to_pylist()]


def chunk_text(text: AnyStr, boundary_pattern: re.Pattern) -> Iterator[AnyStr]:
    """Split text into chunks of about a million characters, breaking only where ``boundary_pattern`` matches."""
    start = 0
    while len(text) - start > _STRETCH and (
        match := boundary_pattern.search(text, start + _STRETCH)
    ):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the XXH64 hashes of all space-joined shingles of ``shingle_words`` words, one array per text chunk.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than a shingle produces a
    single shingle, and a text with no words produces none.
    """
    words, total_shingles = [], 0
    for chunk in chunk_text(text, _ASCII_WHITESPACE_PATTERN):
        words += chunk.lower().split()
        if (num_shingles := len(words) - shingle_words + 1) > 0:
            shingles = map(
                b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
            )
            yield np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)),
                np.uint64,
                num_shingles,
            )
            words, total_shingles = words[num_shingles:], total_shingles + num_shingles
    if words and not total_shingles:
        yield np.array(
            [xxhash.xxh64_intdigest(b" ".join(words), _SHINGLE_SEED)], np.uint64
        )


class WordCache(dict):
    """Memoises ``compute(word)`` as ``cache[word]``. Only short words are cached, and the cache is cleared when full.

    ``compute`` must be a bound method of the cache's owner. It is held by weak reference to avoid a reference cycle,
    so both objects are freed as soon as their task ends.
    """

    _CAPACITY = 500_000
    _LONGEST_WORD = 64

    def __init__(self, compute: Callable[[Any], Any]) -> None:
        self._compute = WeakMethod(compute)

    def __missing__(self, word: Hashable) -> Any:
        value = self._compute()(word)
        if len(word) <= self._LONGEST_WORD:
            if len(self) >= self._CAPACITY:
                self.clear()
            self[word] = value
        return value
