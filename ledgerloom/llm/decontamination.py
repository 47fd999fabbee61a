"""Finding benchmark items inside documents, in built-in functions only.

1. At every word of every document, windows the size of the items get a SimHash of their words.
2. A fingerprint is cut into four blocks, which are looked up in an index of the items' fingerprints. Two
   fingerprints within ``radius`` bits differ by at most ``radius // 4`` in some block, and the index lists all such
   variants of a block, so none of them is missed.
3. For each candidate, the words that line up with the whole item are compared with it exactly, by weighted shingles.

Items of nearly the same length share a window size, and each is indexed by overlapping windows that cover it from
end to end. The work per word thus does not grow with the number of lengths. Only verified matches are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_sort,
    array_union,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    inline,
    lit,
    lower,
    md5,
    min_by,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from ledgerloom.functions.expressions import alias_columns
from ledgerloom.llm.hamming import (
    hamming_ball_masks,
    hamming_distance,
    long_array_literal,
    bitmask,
)
from ledgerloom.llm.row_keys import row_key, unique_column_name
from ledgerloom.llm.window_hashes import with_window_fingerprints
from ledgerloom.operators.lookup import join_salted
from ledgerloom.sources.scratch import StagingTables, stage

# An item's windows have the largest of these numbers of words that fits into it. Its two ends also get a window of the
# size before, which finds it when the other end is cut off, unless so short a window would often match by chance.
WINDOW_SIZES = (1, 3, 5, 7, 9, 11, 13, 17, 21, 27, 35, 45, 57)
MIN_END_WINDOW_SIZE = 17

_NUM_BLOCKS = 4
_BLOCK_BITS = 64 // _NUM_BLOCKS


@dataclass(frozen=True)
class ContaminationConfig:
    """What counts as a leak, and how large an index may be.

    Words are runs of letters and digits in any case. A candidate is within ``radius`` bits of an item's window. Its
    similarity is the share of the item's distinct shingles that it holds, each weighted by one over the number of
    items that have it, so that wording common to many items proves little. Items shorter than a shingle occur by
    chance and never match. The index is broadcast with its items. If it has more than ``max_index_rows``, the
    items are searched for in parts, one per pass over the documents, with the same result.
    """

    radius: int = 7
    shingle_words: int = 5
    min_similarity: float = 0.8
    max_index_rows: int = 2_000_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The id, ``item_id``, ``similarity`` and ``first_word`` (from 0) of each item's best match in each document.

    ``benchmark`` has ``item_id`` and ``text``. Items with the same words count as one, under their smallest id, and
    so do repeated documents. Of equally good matches the first is given. Null and empty texts match nothing.
    """
    leaks = _find_best_matches(docs, benchmark, search, id_col, text_col)
    return leaks.select(
        col("key.id").alias(id_col), "item_id", "similarity", "first_word"
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: its id, whether it is ``contaminated``, by ``n_items``, and the best ``similarity``.

    A clean row has zeros. Rows with the same id, or none, are each judged by their own text.
    """
    leaks = _find_best_matches(docs, benchmark, search, id_col, text_col)
    per_document = leaks.groupBy("key").agg(
        count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    flagged = (
        docs.select(row_key(id_col, text_col).alias("key"))
        .join(per_document, "key", "left")
        .fillna(0)
    )
    contaminated = (col("n_items") > 0).alias("contaminated")
    return flagged.select(
        col("key.id").alias(id_col), contaminated, "n_items", "similarity"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The rows, unchanged and repeated ones too, in which :func:`find_leaks` finds nothing."""
    key = unique_column_name(docs, "key")
    leaks = _find_best_matches(docs, benchmark, search, id_col, text_col).select(
        col("key").alias(key)
    )
    return docs.join(leaks, row_key(id_col, text_col) == col(key), "left_anti")


def _find_best_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContaminationConfig,
    id_col: str,
    text_col: str,
) -> DataFrame:
    texts = docs.select(
        row_key(id_col, text_col).alias("key"), _words(text_col).alias("words")
    )
    with StagingTables(docs.sparkSession) as tables:
        items = tables.stage(
            _prepare_benchmark_items(benchmark, search.shingle_words), "benchmark-items"
        )
        in_use = (
            items.select(inline("windows")).agg(collect_set("window_size")).first()[0]
        )
        sizes = sorted(in_use) or WINDOW_SIZES[:1]
        variants = hamming_ball_masks(range(_BLOCK_BITS), search.radius // _NUM_BLOCKS)
        index = _build_lsh_index(items, sizes, variants)
        probes = _build_probes(texts, sizes)
        shingles = tables.stage(
            _weighted_shingles(items, search.shingle_words), "benchmark-shingles"
        )
        found = []
        for part in _item_batch_filters(
            items, search.max_index_rows // (_NUM_BLOCKS * len(variants))
        ):
            candidates = _find_candidates(probes, index.filter(part), search.radius)
            found.append(
                stage(
                    _verify_candidates(candidates, shingles.filter(part), search),
                    "leaks",
                )
            )
        return reduce(DataFrame.union, found)


def _item_batch_filters(items: DataFrame, max_windows: int) -> list[Column]:
    """Conditions that divide the items so that no part has more windows, not counting its longest item."""
    parts, windows = 1, F.size("windows")
    while True:
        part = pmod(xxhash64("item"), lit(parts))
        sizes = items.groupBy(part).agg(
            (F.sum(windows) - F.max(windows)).alias("windows")
        )
        if sizes.filter(col("windows") > max_windows).isEmpty():
            return [part == number for number in range(parts)]
        parts += parts // 4 + 1


def _words(text_col: str) -> Column:
    text = lower(coalesce(col(text_col).cast("string"), lit("")))
    return regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _with_word_hashes(rows: DataFrame) -> DataFrame:
    return rows.withColumn("hashes", transform("words", lambda word: xxhash64(word)))


def _shingles(length: int) -> Column:
    starts = when(
        F.size("words") >= length, sequence(lit(1), F.size("words") - length + 1)
    )
    return transform(
        starts, lambda start: array_join(F.slice("words", start, length), " ")
    )


def _prepare_benchmark_items(benchmark: DataFrame, min_words: int) -> DataFrame:
    """``item, item_id, words``, and the ``windows`` that cover the item, as ``window_size`` and ``position``."""
    worded = benchmark.select("item_id", _words("text").alias("words")).filter(
        F.size("words") >= min_words
    )
    items = worded.groupBy("words").agg(F.min("item_id").alias("item_id"))
    return items.withColumns(
        {
            "item": unhex(md5(array_join("words", " "))),
            "windows": _covering_windows(F.size("words")),
        }
    )


def _covering_windows(words: Column) -> Column:
    def windows(size: Column, step: Column) -> Column:
        positions = array_union(
            sequence(lit(0), words - size, step), array(words - size)
        )
        return transform(
            positions,
            lambda position: struct(
                *alias_columns(window_size=size, position=position)
            ),
        )

    fitting = F.filter(lit(list(WINDOW_SIZES)), lambda size: size <= words)
    size, shorter = (try_element_at(fitting, lit(place)) for place in (-1, -2))
    ends = when(shorter >= MIN_END_WINDOW_SIZE, windows(shorter, step=words)).otherwise(
        array()
    )
    return concat(windows(size, step=(size / 8 + 1).cast("int")), ends)


def _with_block_keys(windows: DataFrame) -> DataFrame:
    """Each window once per block, with one long that holds its size, the block's number and the block's bits."""
    blocks = windows.withColumn("block", explode(lit(list(range(_NUM_BLOCKS)))))
    bits = f"shiftrightunsigned(fingerprint, block * {_BLOCK_BITS}) & {(1 << _BLOCK_BITS) - 1}"
    return blocks.selectExpr(
        "*",
        f"shiftleft(size * {_NUM_BLOCKS} + block, {_BLOCK_BITS}) | ({bits}) AS block_key",
    )


def _build_lsh_index(
    items: DataFrame, sizes: list[int], variants: list[int]
) -> DataFrame:
    starts = _with_word_hashes(items).select("item", "hashes", inline("windows"))
    blocks = _with_block_keys(
        with_window_fingerprints(starts, sizes).filter("size = window_size")
    )
    return blocks.withColumn("flips", explode(long_array_literal(variants))).selectExpr(
        "block_key ^ flips AS block_key",
        "fingerprint AS item_fingerprint",
        "item",
        "position AS offset",
        "size(hashes) AS item_words",
    )


def _build_probes(texts: DataFrame, sizes: list[int]) -> DataFrame:
    last = F.size("hashes") - min(sizes)
    starts = _with_word_hashes(texts).withColumn(
        "position", explode(when(last >= 0, sequence(lit(0), last)))
    )
    return _with_block_keys(with_window_fingerprints(starts, sizes))


def _find_candidates(probes: DataFrame, index: DataFrame, radius: int) -> DataFrame:
    """``key, item, first_word`` and the document's ``words`` that line up with the whole item."""
    is_near = hamming_distance("fingerprint", "item_fingerprint") <= radius
    # A pair that several blocks find is kept for the first of them only.
    differing = col("fingerprint").bitwiseXOR(col("item_fingerprint"))
    for block in range(_NUM_BLOCKS - 1):
        in_block = differing.bitwiseAND(
            bitmask(range(block * _BLOCK_BITS, (block + 1) * _BLOCK_BITS))
        )
        is_near &= (col("block") <= block) | (
            bit_count(in_block) > radius // _NUM_BLOCKS
        )
    near = probes.join(broadcast(index), "block_key").filter(is_near)
    start = col("position") - col("offset")
    first_word = greatest(start, lit(0))
    words = F.slice("words", first_word + 1, start + col("item_words") - first_word)
    return near.select(
        "key", "item", first_word.alias("first_word"), words.alias("words")
    )


def _weighted_shingles(items: DataFrame, length: int) -> DataFrame:
    """Per ``item``, its distinct shingles in ``classes`` by the ``n_items`` that have them."""
    own = items.select(
        "item", "item_id", explode(array_distinct(_shingles(length))).alias("shingle")
    )
    counted = join_salted(
        own,
        own.groupBy("shingle").agg(count("*").alias("n_items")),
        "shingle",
        spread_by="item",
    )
    by_weight = counted.groupBy("item", "item_id", "n_items").agg(
        collect_list("shingle").alias("shingles")
    )
    classes = array_sort(collect_list(struct("n_items", "shingles"))).alias("classes")
    return by_weight.groupBy("item", "item_id").agg(classes)


def _verify_candidates(
    candidates: DataFrame, shingles: DataFrame, search: ContaminationConfig
) -> DataFrame:
    def weight(among: Callable[[Column], Column]) -> Column:
        return aggregate(
            "classes",
            lit(0.0),
            lambda total, c: total + F.size(among(c["shingles"])) / c["n_items"],
        )

    pairs = candidates.join(broadcast(shingles), "item")
    shared = weight(lambda own: array_intersect(own, _shingles(search.shingle_words)))
    # Coming out of a generator, the similarity is not worked out again inside the join.
    scored = pairs.withColumn(
        "similarity", explode(array(shared / weight(lambda own: own)))
    )
    first_word = min_by("first_word", struct(-col("similarity"), "first_word")).alias(
        "first_word"
    )
    matches = scored.filter(col("similarity") >= search.min_similarity).groupBy(
        "key", "item", "item_id"
    )
    return matches.agg(F.max("similarity").alias("similarity"), first_word).drop("item")
