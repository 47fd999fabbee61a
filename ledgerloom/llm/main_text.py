"""Extract the main text of web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Labelled pages are used to estimate the probability that each token kind is content in each page zone. A word scores
that probability, a tag is penalised in proportion to its complement, and a single pass finds the contiguous token
span with the highest total score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, isnotnull, lit, pmod, xxhash64

from ledgerloom.llm.html_tokens import WORD_KINDS, ParsedPage, Token
from ledgerloom.llm.texts import decoded, to_utf8_bytes

Weights = Mapping[tuple[str, str], float]

BLOCK_SEPARATOR = "\n\n"

# Penalty for a tag that never occurs in content, measured in words with a content probability of 1.
_TAG_COST = 8.0
# Prior content probabilities by token kind and zone, each weighted by a pseudo-count of _PRIOR_TOKENS.
_PRIOR_TOKENS = 20
_PRIOR_ZONES = (
    "article",
    "prose",
    "other",
    "unmarked",
    "inset",
    "outside",
    "furniture",
)
_PRIORS = {
    "words": (0.99, 0.95, 0.4, 0.1, 0.001, 0.01, 0.001),
    "link words": (0.3, 0.2, 0.05, 0.01, 0.001, 0.001, 0.001),
    "paragraph": (0.995, 0.99, 0.9, 0.7, 0.999, 0.1, 0.01),
    "heading": (0.995, 0.99, 0.9, 0.5, 0.999, 0.1, 0.01),
    "inline": (0.995, 0.99, 0.9, 0.7, 0.999, 0.1, 0.01),
    "list": (0.98, 0.97, 0.7, 0.3, 0.999, 0.1, 0.01),
    "table": (0.99, 0.97, 0.5, 0.3, 0.999, 0.1, 0.01),
    "media": (0.98, 0.97, 0.7, 0.3, 0.999, 0.1, 0.01),
    "link": (0.9, 0.9, 0.6, 0.3, 0.999, 0.1, 0.01),
    "box": (0.99, 0.98, 0.4, 0.2, 0.999, 0.05, 0.01),
    "division": (0.97, 0.7, 0.2, 0.1, 0.995, 0.05, 0.01),
}


def label_by_markup(
    pages_df: DataFrame,
    max_pages: int = 20_000,
    id_col: str = "page_id",
    html_col: str = "html",
) -> DataFrame:
    """Return ``html, text`` training rows from pages with article markup, for use when there are no manual labels.

    At most roughly ``max_pages`` pages are parsed. They are sampled deterministically by a hash of the id and HTML.
    """

    @arrow_udf("string")
    def extract_article_text(html_batch: pa.Array) -> pa.Array:
        articles = (
            [token for token in ParsedPage(html).tokens() if token.zone == "article"]
            for html in decoded(html_batch)
        )
        return pa.array(map(_join_text_blocks, articles), pa.string())

    is_sampled = (
        pmod(xxhash64(id_col, html_col), lit(max(pages_df.count(), 1))) < max_pages
    )
    sample_df = pages_df.filter(is_sampled).select(col(html_col).alias("html"))
    # Mark the UDF nondeterministic so Spark does not evaluate it twice, for the filter and for the projection.
    return sample_df.withColumn(
        "text", extract_article_text.asNondeterministic()(to_utf8_bytes("html"))
    ).filter("text != ''")


def fit_weights(
    labelled_df: DataFrame, html_col: str = "html", text_col: str = "text"
) -> Weights:
    """Fit token weights by zone and kind. Word weights are always positive and tag weights always negative.

    A label is the page's main text, with blank lines between blocks. Each page is also counted with its article and
    boilerplate markup ignored, so the weights generalise to pages without it. With no examples, the priors are used.
    """

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for html, text in zip(*map(decoded, batch.columns)):
                _count_tokens(ParsedPage(html), text, counts)
        if counts:
            rows = [
                dict(zip(("zone", "kind", "in_content"), key), tokens=num_tokens)
                for key, num_tokens in counts.items()
            ]
            yield pa.RecordBatch.from_pylist(rows)

    pages_df = (
        labelled_df.filter(isnotnull(text_col))
        .select(to_utf8_bytes(html_col), to_utf8_bytes(text_col))
        .toDF("html", "text")
    )
    partial_counts_df = pages_df.mapInArrow(
        count_partition_tokens,
        "zone string, kind string, in_content boolean, tokens long",
    )
    token_counts = Counter(
        {
            row[:3]: row[3]
            for row in partial_counts_df.groupBy("zone", "kind", "in_content")
            .sum("tokens")
            .collect()
        }
    )
    weights = {}
    for kind, priors in _PRIORS.items():
        for zone, prior in zip(_PRIOR_ZONES, priors):
            content_count = token_counts[zone, kind, True]
            non_content_count = token_counts[zone, kind, False]
            probability = (content_count + prior * _PRIOR_TOKENS) / (
                content_count + non_content_count + _PRIOR_TOKENS
            )
            weights[zone, kind] = (
                probability if kind in WORD_KINDS else -_TAG_COST * (1 - probability)
            )
    return weights


def extract_main_text(
    pages_df: DataFrame,
    weights: Weights,
    html_col: str = "html",
    output_col: str = "text",
) -> DataFrame:
    """Add the main text of each row's full HTML. Duplicate rows are preserved and no shuffle is needed.

    The highest-scoring token span (the first, on ties) is expanded to whole blocks, and boilerplate in it is removed.
    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank line.
    Null, empty and boilerplate-only pages produce an empty string.
    """
    weights = dict(weights)

    @arrow_udf("string")
    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                _extract_page_text(ParsedPage(html).tokens(), weights)
                for html in decoded(html_batch)
            ],
            pa.string(),
        )

    return pages_df.withColumn(output_col, extract_batch(to_utf8_bytes(html_col)))


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first, shortest slice with the maximum sum, or an empty slice if no score is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, i + 1)
            best_sum = running_sum
    return best_slice


def _extract_page_text(tokens: Sequence[Token], weights: Weights) -> str:
    best_span = find_max_subarray(
        weights[token.zone, token.kind] * _token_size(token) for token in tokens
    )
    blocks = {token.block for token in tokens[best_span]}
    return _join_text_blocks(token for token in tokens if token.block in blocks)


def _token_size(token: Token) -> int:
    return token.words if token.kind in WORD_KINDS else 1


def _is_content_text(token: Token) -> bool:
    return token.kind in WORD_KINDS and token.zone not in ("furniture", "inset")


def _text_by_block(tokens: Iterable[Token]) -> dict[int, str]:
    block_groups = groupby(filter(_is_content_text, tokens), attrgetter("block"))
    return {
        block: " ".join("".join(token.text for token in group).split())
        for block, group in block_groups
    }


def _join_text_blocks(tokens: Iterable[Token]) -> str:
    return BLOCK_SEPARATOR.join(filter(None, _text_by_block(tokens).values()))


def _count_tokens(page: ParsedPage, label: str, counts: Counter) -> None:
    """Add a page's tokens to ``counts``, keyed by ``zone, kind, in_content``.

    A tag counts as content if it lies between content words or encloses the content blocks.
    """
    tokens = page.tokens()
    label_texts = {" ".join(block.split()) for block in label.split(BLOCK_SEPARATOR)}
    content_blocks = {
        block
        for block, text in _text_by_block(tokens).items()
        if text and text in label_texts
    }
    content_indices = {
        i
        for i, token in enumerate(tokens)
        if token.block in content_blocks and _is_content_text(token)
    }
    if label.strip() and not content_indices:
        return
    first = min(content_indices, default=0)
    last = max(content_indices, default=-1)
    while content_indices and first > 0 and _is_text_delimiter(tokens[first - 1], "<"):
        first -= 1
    while (
        content_indices
        and last + 1 < len(tokens)
        and _is_text_delimiter(tokens[last + 1], ">")
    ):
        last += 1
    augmented_variants = (
        page.tokens(use_declarations=False, use_marks=use_marks)
        for use_marks in (True, False)
    )
    for variant in {tuple(tokens), *map(tuple, augmented_variants)}:
        for i, token in enumerate(variant):
            in_content = (
                i in content_indices if token.kind in WORD_KINDS else first <= i <= last
            )
            counts[token.zone, token.kind, in_content] += _token_size(token)


def _is_text_delimiter(token: Token, tag_marker: str) -> bool:
    return (
        not token.words
        if token.kind in WORD_KINDS
        else token.text == tag_marker and token.kind != "division"
    )
