"""Detect near-duplicate documents with SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Texts are scanned once. The search then runs on distinct fingerprints, so any number of exact duplicates contributes
a single row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    first,
    isnull,
    struct,
)

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.hamming import (
    hamming_ball_masks,
    hamming_distance,
    long_array_literal,
    bitmask,
)
from ledgerloom.llm.row_keys import number_duplicates, row_key, unique_column_name
from ledgerloom.llm.texts import shingle_hashes, to_utf8_bytes
from ledgerloom.operators.lookup import join_salted
from ledgerloom.sources.scratch import StagingTables, stage

# 32-bit segments keep random collisions rare for up to billions of distinct fingerprints.
_SEGMENTS = (range(0, 32), range(32, 64))
_BUCKET_KEY = ["segment", "value"]


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long, setting each bit that is set in more than half of its shingle hashes.

    Null texts and texts with no words have fingerprint 0.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return compute_fingerprints(to_utf8_bytes(text))


def group_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of every input row.

    Fingerprints that differ in at most ``max_distance`` bits are linked, and each connected component is identified
    by its smallest id. Null and empty texts have fingerprint 0 and are linked like any other. Duplicate rows are
    preserved. ``component_id`` is null only if every id in the component is null.
    """
    fingerprints_df = _stage_fingerprints(docs_df, shingle_words, id_col, text_col)
    grouped_df = join_salted(
        fingerprints_df,
        _find_representatives(fingerprints_df, max_distance),
        "fingerprint",
        spread_by="key",
    )
    return grouped_df.select(
        col("key.id").alias(id_col),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component found by :func:`group_near_duplicates`.

    The row with the smallest id is kept. Ties are broken by hashes of the text and of the other columns.
    """
    fingerprints_df = _stage_fingerprints(docs_df, shingle_words, id_col, text_col)
    key_col = unique_column_name(docs_df, "key")
    row_number_col = unique_column_name(docs_df, "copy")
    representatives_df = (
        _find_representatives(fingerprints_df, max_distance)
        .filter("leads")
        .select(col("leader").alias(key_col))
    )
    # Match the representatives' key type exactly so the join needs no cast and can reuse the window's shuffle.
    join_key = row_key(id_col, text_col).cast(
        representatives_df.schema[key_col].dataType
    )
    numbered_df = number_duplicates(
        docs_df, join_key, key_col, row_number_col, text_col
    )
    return (
        numbered_df.filter(col(row_number_col) == 1)
        .join(representatives_df, key_col, "left_semi")
        .drop(key_col, row_number_col)
    )


def link_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, max_bucket_size: int = 64
) -> DataFrame:
    """Return edges ``a, b`` between distinct ``fingerprint`` values within ``max_distance`` bits of each other.

    The edges give the same connected components as an all-pairs comparison. Any pair within the distance is close in
    at least one segment, so each fingerprint probes every segment's index with a small Hamming ball around its own
    value, and candidate pairs are verified on all 64 bits. Hot buckets with more than ``max_bucket_size`` entries
    would make this join quadratic, so fingerprints that belong to or probe one are linked by
    :func:`_link_through_midpoints` instead. The components do not depend on ``max_bucket_size``.
    """
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")
    index_df = _segment_probes(fingerprints_df, [0] * len(_SEGMENTS)).withColumnRenamed(
        "fingerprint", "b"
    )
    # Pigeonhole principle: if every segment differed by more than its radius, the total would exceed max_distance.
    radii = [
        (max_distance - segment) // len(_SEGMENTS) for segment in range(len(_SEGMENTS))
    ]
    probes_df = _segment_probes(fingerprints_df, radii).withColumnRenamed(
        "fingerprint", "a"
    )
    hot_buckets_df = (
        index_df.groupBy(*_BUCKET_KEY)
        .count()
        .filter(col("count") > max_bucket_size)
        .select(*_BUCKET_KEY)
    )
    candidates_df = probes_df.join(hot_buckets_df, _BUCKET_KEY, "left_anti").join(
        index_df.join(hot_buckets_df, _BUCKET_KEY, "left_anti"), _BUCKET_KEY
    )
    verified_df = candidates_df.filter(
        hamming_distance("a", "b").between(1, max_distance)
    ).select("a", "b")
    hot_fingerprints_df = (
        probes_df.join(hot_buckets_df, _BUCKET_KEY, "left_semi").select("a").distinct()
    )
    return verified_df.union(_link_through_midpoints(hot_fingerprints_df, max_distance))


def _segment_probes(fingerprints_df: DataFrame, radii: list[int]) -> DataFrame:
    """Return ``fingerprint, segment, value`` rows for the values within each segment's Hamming radius.

    Values greater than the fingerprint's own segment value are skipped, as a pair only needs to be found from one side.
    """
    probe_structs_sql = ", ".join(
        f"named_struct('segment', {segment}, 'bits', {bitmask(bits)}L, 'flips', {flip_mask}L)"
        for segment, (bits, radius) in enumerate(zip(_SEGMENTS, radii))
        for flip_mask in hamming_ball_masks(bits, radius)
    )
    segment_value = col("fingerprint").bitwiseAND(col("bits"))
    probes_df = fingerprints_df.selectExpr(
        "fingerprint", f"inline(array({probe_structs_sql}))"
    )
    probes_df = probes_df.withColumn("value", segment_value.bitwiseXOR(col("flips")))
    return probes_df.filter(col("value") <= segment_value).select(
        "fingerprint", *_BUCKET_KEY
    )


def _link_through_midpoints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges between the values of ``a``, at a fixed cost per fingerprint regardless of density.

    Two fingerprints are within the distance exactly when their Hamming balls of half that radius intersect. All
    fingerprints whose balls contain a given midpoint are linked to the one nearest to it, and their number is bounded
    by the size of a ball.
    """
    flip_masks = explode(
        long_array_literal(hamming_ball_masks(range(64), (max_distance + 1) // 2))
    )
    midpoints_df = fingerprints_df.select("a", flip_masks.alias("flips")).selectExpr(
        "a", "a ^ flips AS midpoint"
    )
    nearest = first("a").over(
        Window.partitionBy("midpoint").orderBy(hamming_distance("a", "midpoint"), "a")
    )
    return midpoints_df.select("a", nearest.alias("b")).filter(
        hamming_distance("a", "b").between(1, max_distance)
    )


def _stage_fingerprints(
    docs_df: DataFrame, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    fingerprint = simhash(text_col, shingle_words).alias("fingerprint")
    return stage(
        docs_df.select(row_key(id_col, text_col).alias("key"), fingerprint), "simhashes"
    )


def _find_representatives(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to the row key of its component's representative document (``leader``).

    ``leads`` is true for the representative's own fingerprint.
    """
    with StagingTables(fingerprints_df.sparkSession) as staging:
        min_key = F.min(struct(isnull("key.id").alias("nameless"), "key")).alias(
            "first"
        )
        distinct_df = staging.stage(
            fingerprints_df.groupBy("fingerprint").agg(min_key), "distinct-simhashes"
        )
        roots_df = connected_components(
            link_fingerprints(distinct_df, max_distance), staging
        ).toDF("fingerprint", "root")
        components_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
        components_df = staging.stage(components_df, "roots")
        representatives_df = components_df.groupBy("root").agg(
            F.min("first")["key"].alias("leader")
        )
        joined_df = join_salted(
            components_df, representatives_df, "root", spread_by="fingerprint"
        )
        return stage(
            joined_df.selectExpr(
                "fingerprint", "leader", "leader = first.key AS leads"
            ),
            "leaders",
        )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for hashes in shingle_hashes(text, shingle_words):
        bits = np.unpackbits(
            hashes.astype("<u8", copy=False).view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").tobytes(),
        "little",
        signed=True,
    )
