"""Byte-level BPE encoding and decoding that produces the same token ids as the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, normalizers

from ledgerloom.llm.texts import (
    WordCache,
    decoded,
    slice_batches,
    chunk_text,
    to_utf8_bytes,
)

# Byte-level pre-tokenization regex, parameterized by three character classes. Each match is merged independently.
_PRETOKENIZE_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{0}]+| ?[{1}]+| ?[^{2}{0}{1}]+|[{2}]+(?![^{2}])|[{2}]+"
)
_LETTERS = r"\p{L}"
_DIGITS = r"\p{N}"
_SPACES = r"\s"
_WORD_BOUNDARY_PATTERN = regex.compile(r"(?<=\S)\s")
# Bytes that map to their own code point in a vocabulary file. The rest map to U+0100 and up, in order.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_NO_SYMBOL = -1


@dataclass(frozen=True)
class BpeVocabulary:
    """BPE lookup tables: id to bytes, byte to id, ``(left, right, merged)`` ids by rank, and added token to id."""

    pieces: list[bytes]
    byte_ids: list[int]
    merges: list[tuple[int, int, int]]
    added_tokens: dict[str, int]

    @classmethod
    def from_file(cls, path: str | Path) -> BpeVocabulary:
        """Load a ``tokenizer.json``. Raises ``ValueError`` if its config would not match plain byte-level BPE."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_config(config)
        vocab = config["model"]["vocab"]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(256 + n): b for n, b in enumerate(non_printable)
        }
        pieces = {token_id: text.encode() for text, token_id in added_tokens.items()}
        pieces |= {
            n: bytes(map(char_to_byte.__getitem__, piece))
            for piece, n in vocab.items()
            if piece not in added_tokens
        }
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        return cls(
            [pieces.get(token_id, b"") for token_id in range(max(pieces) + 1)],
            [
                vocab[character]
                for character in sorted(char_to_byte, key=char_to_byte.get)
            ],
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in merge_pairs
            ],
            added_tokens,
        )


def encode(
    docs: DataFrame,
    vocabulary: BpeVocabulary,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Add a column of token ids to every row, including duplicates, with no shuffle, extra tokens or truncation.

    Null and empty texts produce an empty array. Added tokens such as ``<|endoftext|>`` are encoded as a single id.
    If the highest-priority merge applies at several positions, the leftmost is applied first.
    """
    return docs.withColumn(
        output_col,
        arrow_udf(_make_batch_encoder(docs, vocabulary), "array<int>")(
            to_utf8_bytes(text_col)
        ),
    )


def decode(
    docs: DataFrame,
    vocabulary: BpeVocabulary,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add a column of text decoded from the token ids, including added tokens. Does not shuffle.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    decode_table_bc = docs.sparkSession.sparkContext.broadcast(
        _build_decode_table(vocabulary)
    )

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _decode_batch(id_lists, decode_table_bc.value)
            for id_lists in slice_batches(batches)
        )

    return docs.withColumn(output_col, decode_udf(ids_col))


def round_trip(
    docs: DataFrame, vocabulary: BpeVocabulary, text_col: str = "text"
) -> DataFrame:
    """Apply :func:`encode` and :func:`decode` in a single UDF, using one Python worker per task instead of two."""
    encode_batches = _make_batch_encoder(docs, vocabulary)
    decode_table_bc = docs.sparkSession.sparkContext.broadcast(
        _build_decode_table(vocabulary)
    )

    @arrow_udf("token_ids array<int>, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in encode_batches(batches):
            yield pa.StructArray.from_arrays(
                [id_lists, _decode_batch(id_lists, decode_table_bc.value)],
                ["token_ids", "decoded"],
            )

    result = round_trip_udf(to_utf8_bytes(text_col))
    return docs.withColumns({name: result[name] for name in ("token_ids", "decoded")})


def _make_batch_encoder(
    docs: DataFrame, vocabulary: BpeVocabulary
) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """Broadcast the vocabulary and return a function that encodes Arrow batches of text on the executors."""
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))
    unsupported_ranges = _unsupported_unicode_ranges()

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _BpeEncoder(BpeVocabulary(**vocabulary_bc.value), unsupported_ranges)
        for texts in slice_batches(batches):
            yield pa.array(
                [encoder.encode(text) for text in decoded(texts)], pa.list_(pa.int32())
            )

    return encode_batches


def _build_decode_table(vocabulary: BpeVocabulary) -> pa.Array:
    """Build the id-to-bytes lookup table, with a trailing empty entry for unknown ids."""
    return pa.array([*vocabulary.pieces, b""], pa.binary())


def _decode_batch(id_lists: pa.Array, decode_table: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    unknown_id = len(decode_table) - 1
    token_bytes = decode_table.take(
        np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
    )
    offsets = np.cumsum(
        [0, *id_lists.value_lengths().fill_null(0).to_numpy()], dtype=np.int32
    )
    return pa.array(
        decoded(pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")),
        pa.string(),
    )


class _BpeEncoder:
    """Per-task BPE encoder. Caches each word's ids as packed ints, which are compact and fast to concatenate."""

    def __init__(self, vocabulary: BpeVocabulary, unsupported_ranges: str) -> None:
        supported_classes = (
            f"[{char_class}--[{unsupported_ranges}]]"
            for char_class in (_LETTERS, _DIGITS)
        )
        self._any_word = regex.compile(
            _PRETOKENIZE_TEMPLATE.format(*supported_classes, _SPACES), regex.VERSION1
        )
        # Fast path: an equivalent pattern, several times faster, for text below the first unsupported code point.
        low_chars = "".join(map(chr, range(ord(unsupported_ranges[0]))))
        low_classes = (
            re.escape("".join(regex.findall(char_class, low_chars)))
            for char_class in (_LETTERS, _DIGITS, _SPACES)
        )
        self._low_word = re.compile(_PRETOKENIZE_TEMPLATE.format(*low_classes))
        self._high_character = re.compile(f"[{unsupported_ranges[0]}-\U0010ffff]")
        self._byte_ids = vocabulary.byte_ids
        self._merges = vocabulary.merges
        # A pair's merge rank is self._ranks[left][right]. The extra last entry is for _NO_SYMBOL.
        self._ranks = [{} for _ in range(len(vocabulary.pieces) + 1)]
        for rank, (left, right, _) in enumerate(vocabulary.merges):
            self._ranks[left][right] = rank
        self._added = {
            text: array("i", [token_id]).tobytes()
            for text, token_id in vocabulary.added_tokens.items()
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_token = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._words = WordCache(self._merge)

    def encode(self, text: str) -> np.ndarray:
        packed_ids = []
        word_pattern = (
            self._any_word if self._high_character.search(text) else self._low_word
        )
        for part in self._added_token.split(text):
            if part in self._added:
                packed_ids.append(self._added[part])
            else:
                for chunk in chunk_text(part, _WORD_BOUNDARY_PATTERN):
                    packed_ids.append(
                        b"".join(
                            map(self._words.__getitem__, word_pattern.findall(chunk))
                        )
                    )
        return np.frombuffer(b"".join(packed_ids), np.int32)

    def _merge(self, word: str) -> bytes:
        """Apply merges in rank order to a doubly linked list of symbols, in O(n log n) for a word of n bytes."""
        ranks, merges = self._ranks, self._merges
        # The trailing sentinel terminates both ends of the list, since index -1 also refers to it.
        symbols = [*map(self._byte_ids.__getitem__, word.encode()), _NO_SYMBOL]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        # Heap entries are packed as rank * width + position, since ints compare faster than tuples.
        width = len(symbols)
        pair_ranks = map(dict.get, map(ranks.__getitem__, symbols), symbols[1:])
        heap = [
            rank * width + pos
            for pos, rank in enumerate(pair_ranks)
            if rank is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = divmod(heappop(heap), width)
            left, right, merged = merges[rank]
            if symbols[pos] != left or symbols[right_pos := next_pos[pos]] != right:
                continue  # Stale entry: an earlier merge consumed one of the two symbols.
            symbols[pos], symbols[right_pos] = merged, _NO_SYMBOL
            successor = next_pos[pos] = next_pos[right_pos]
            prev_pos[successor] = pos
            if (rank := ranks[symbols[prev_pos[pos]]].get(merged)) is not None:
                heappush(heap, rank * width + prev_pos[pos])
            if (rank := ranks[merged].get(symbols[successor])) is not None:
                heappush(heap, rank * width + pos)
        return array(
            "i", [symbol for symbol in symbols if symbol != _NO_SYMBOL]
        ).tobytes()


@cache
def _unsupported_unicode_ranges() -> str:
    """Return character class ranges for letters and digits missing from the older Unicode tables in ``tokenizers``."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    unmatched_chars = normalizers.Replace(Regex(r"[\p{L}\p{N}]+"), " ").normalize_str(
        all_chars
    )
    return (
        "".join(
            f"{run[0]}-{run[-1]}"
            for run in regex.findall(r"[\p{L}\p{N}]+", unmatched_chars)
        )
        or "\U0010ffff"
    )


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    violations = [
        model["type"] != "BPE" or any(map(model.get, unsupported_options)),
        config["normalizer"],
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(violations):
        raise ValueError(
            "only byte-level BPE without normalisation, prefixes or suffixes is supported"
        )
