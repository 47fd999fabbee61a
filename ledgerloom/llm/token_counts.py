"""Count the tokens a unigram tokenizer would produce for each text, without materialising them.

An Aho-Corasick automaton finds all vocabulary matches in one pass. The Viterbi algorithm then tracks only the best
score and its token count at each position, so no lattice or backtracking is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import merge
from math import inf
from operator import itemgetter
from pathlib import Path

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from ledgerloom.llm.texts import WordCache, decoded, chunk_text, to_utf8_bytes

# SentencePiece's space marker, and the penalty it subtracts from the lowest piece score for an unknown character.
_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0

_WORD_PATTERN = re.compile(f"{_SPACE_MARKER}*[^{_SPACE_MARKER}]+|{_SPACE_MARKER}+")
_WORD_BOUNDARY_PATTERN = re.compile(f"(?<=[^{_SPACE_MARKER}]){_SPACE_MARKER}")


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces and their scores, with U+2581 representing a space.

    With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte. Without it, consecutive unknown
    characters count as one token. ``normalizer`` is a serialised SentencePiece model used to normalise the text. If it
    is omitted, a leading space is added and the text is otherwise unchanged.
    """

    scores: dict[str, float]
    byte_fallback: bool = False
    normalizer: bytes | None = None

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> UnigramVocabulary:
        """Load the non-special pieces, scores and normalisation rules of a SentencePiece model.

        A BPE-trained model is also read as a unigram model. Counts then reflect the highest-scoring segmentation
        into its pieces rather than the result of applying its merges.
        """
        model_bytes = Path(path).read_bytes()
        model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        piece_ids = range(len(model))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in piece_ids
            if not any(check(i) for check in special_checks)
        }
        return cls(scores, any(map(model.is_byte, piece_ids)), model_bytes)


def count_tokens(
    docs_df: DataFrame,
    vocabulary: UnigramVocabulary,
    text_col: str = "text",
    output_col: str = "n_tokens",
) -> DataFrame:
    """Add the token count of each row's full text. Duplicate rows are preserved and no shuffle is needed.

    Null and empty texts have 0 tokens. At each position, ties between segmentations go to the one whose last piece
    starts earliest, matching both SentencePiece and ``tokenizers``. Scores are summed in double precision, as in
    ``tokenizers``.
    """
    if not vocabulary.scores:
        raise ValueError("the vocabulary has no pieces")
    broadcast_vocabulary = docs_df.sparkSession.sparkContext.broadcast(vars(vocabulary))

    @arrow_udf("long")
    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _UnigramTokenCounter(UnigramVocabulary(**broadcast_vocabulary.value))
        for texts in batches:
            yield pa.array(map(counter.count, decoded(texts)), pa.int64())

    return docs_df.withColumn(output_col, count_batch_tokens(to_utf8_bytes(text_col)))


class _UnigramTokenCounter:
    """Per-task token counter holding the Aho-Corasick automaton and a cache of token counts by word."""

    def __init__(self, vocabulary: UnigramVocabulary) -> None:
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._characters = {piece for piece in vocabulary.scores if len(piece) == 1}
        self._unknown_score = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        self._byte_fallback = vocabulary.byte_fallback
        self._tokens_span_words = _SPACE_MARKER not in self._characters or any(
            map(_WORD_BOUNDARY_PATTERN.search, vocabulary.scores)
        )
        self._words = WordCache(self._viterbi)
        self._normalize = _escape_spaces
        if vocabulary.normalizer:
            self._normalize = sentencepiece.SentencePieceProcessor(
                model_proto=vocabulary.normalizer
            ).normalize

    def count(self, text: str) -> int:
        text = self._normalize(text)
        if self._tokens_span_words:
            return self._viterbi(text)
        return sum(
            sum(map(self._words.__getitem__, _WORD_PATTERN.findall(chunk)))
            for chunk in chunk_text(text, _WORD_BOUNDARY_PATTERN)
        )

    def _viterbi(self, text: str) -> int:
        """Return the token count of the highest-scoring segmentation.

        Matches are ordered by end position, then longest first, so only a strictly higher score replaces the best.
        """
        best_scores = [0.0] + [-inf] * len(text)
        token_counts = [0] * (len(text) + 1)
        matches = self._automaton.iter(text)
        unknown_end = None
        if not self._characters.issuperset(text):
            unknown_matches = [
                (i, (0, self._unknown_score))
                for i, char in enumerate(text)
                if char not in self._characters
            ]
            matches = merge(matches, unknown_matches, key=itemgetter(0))
        for last_index, (length, score) in matches:
            end = last_index + 1
            if length:
                if (path_score := best_scores[end - length] + score) > best_scores[end]:
                    best_scores[end], token_counts[end] = (
                        path_score,
                        token_counts[end - length] + 1,
                    )
            elif (path_score := best_scores[last_index] + score) > best_scores[end]:
                added_tokens = (
                    len(text[last_index].encode())
                    if self._byte_fallback
                    else int(unknown_end != last_index)
                )
                best_scores[end], token_counts[end], unknown_end = (
                    path_score,
                    token_counts[last_index] + added_tokens,
                    end,
                )
        return token_counts[-1]


def _escape_spaces(text: str) -> str:
    return text and _SPACE_MARKER + text.replace(" ", _SPACE_MARKER)
