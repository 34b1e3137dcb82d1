"""Exact edit-distance similarity join that avoids all-pairs comparisons within large blocks.

Texts are compared within buckets, initially one per block. High-fanout buckets are split using the pigeonhole
principle (Li, Deng, Wang and Feng, "Pass-Join", 2011): if a reference text is split into ``max_edits + 1``
segments, every matching text contains at least one of them unchanged at nearly the same position. Each segment
defines a smaller bucket. The two texts still match once the shared segment is removed, so a bucket that is still
too large is split again on the remaining text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritatlas.functions.text import collection_literal
from meritatlas.operators.frames import union_all
from meritatlas.operators.keyed import find_high_fanout_keys
from meritatlas.scratch import materialize_with_count, materialize

# Maximum number of candidate pairs per bucket before it is split.
PAIR_BUDGET = 20_000

# ``length`` is the remaining length of the bucket's reference texts, or -1 until a split groups them by length.
_BUCKET_KEYS = ["bucket", "length"]


def find_similar_texts(
    queries: DataFrame,
    references: DataFrame,
    max_edits: int,
    pair_budget: int = PAIR_BUDGET,
) -> DataFrame:
    """Return all pairs of query ``text`` and reference ``known_text`` in the same ``block`` within ``max_edits``.

    Both inputs must be materialized and distinct on ``block`` and ``text``. ``edits`` is the Levenshtein distance:
    the number of code point insertions, deletions and substitutions.
    """
    queries = _bucket_by_block(queries)
    references = _bucket_by_block(references)
    matches = []
    while True:
        # Further splits prune few candidates once the remaining reference text is no longer than max_edits.
        splittable = references.filter(~F.col("length").between(0, max_edits))
        hot_buckets, hot_bucket_count = materialize_with_count(
            find_high_fanout_keys(queries, splittable, _BUCKET_KEYS, pair_budget)
        )
        if not hot_bucket_count:
            return union_all(
                [*matches, _match_within_edit_distance(queries, references, max_edits)]
            ).distinct()
        matches.append(
            _match_within_edit_distance(
                queries.join(hot_buckets, _BUCKET_KEYS, "left_anti"),
                references,
                max_edits,
            )
        )
        references = materialize(
            _explode_segments(
                references.join(hot_buckets, _BUCKET_KEYS, "left_semi"),
                _index_segments(max_edits),
                max_edits,
            )
        )
        query_segments = _explode_segments(
            queries.join(hot_buckets, _BUCKET_KEYS, "left_semi"),
            _probe_segments(max_edits),
            max_edits,
        )
        queries = materialize(
            query_segments.join(references, _BUCKET_KEYS, "left_semi").distinct()
        )


def _bucket_by_block(texts: DataFrame) -> DataFrame:
    initial_columns = {
        "bucket": F.xxhash64("block"),
        "length": F.lit(-1),
        "rest": F.col("text"),
    }
    return texts.select("block", "text").withColumns(initial_columns)


def _match_within_edit_distance(
    queries: DataFrame, references: DataFrame, max_edits: int
) -> DataFrame:
    pairs = queries.join(
        references.select(*_BUCKET_KEYS, "block", F.col("text").alias("known_text")),
        [*_BUCKET_KEYS, "block"],
    )
    edit_distance = F.levenshtein("text", "known_text", max_edits).alias("edits")
    return pairs.select("block", "text", "known_text", edit_distance).filter(
        F.col("edits") >= 0
    )


def _index_segments(max_edits: int) -> list[dict[str, int]]:
    """Return the segment specs used to index a reference text."""
    return [
        {"piece": segment_index, "surplus": 0, "shift": 0}
        for segment_index in range(max_edits + 1)
    ]


def _probe_segments(max_edits: int) -> list[dict[str, int]]:
    """Return the possible positions of each segment in a query that is ``surplus`` longer than the reference text.

    In any match, at least one unchanged segment has no more edits than segments on each side of it.
    """
    return [
        {"piece": segment_index, "surplus": length_diff, "shift": shift}
        for segment_index in range(max_edits + 1)
        for length_diff in range(-max_edits, max_edits + 1)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_edits - segment_index
    ]


def _explode_segments(
    texts: DataFrame, segment_specs: list[dict[str, int]], max_edits: int
) -> DataFrame:
    """Emit one row per text and segment spec, bucketed by the segment and with the segment removed from ``rest``."""
    remaining_text = F.col("rest")
    segment_index = F.col("piece")
    reference_length = F.length(remaining_text) - F.col("surplus")

    def get_boundary(index: Column) -> Column:
        return (reference_length * index / (max_edits + 1)).cast("int") + F.col("shift")

    start, end = F.col("start"), F.col("end")
    exploded = texts.select(
        "*",
        F.inline(
            collection_literal(
                segment_specs, "array<struct<piece: int, surplus: int, shift: int>>"
            )
        ),
    )
    segments = exploded.withColumns(
        {"start": get_boundary(segment_index), "end": get_boundary(segment_index + 1)}
    )
    return segments.filter(
        (reference_length >= 0) & (start >= 0) & (end <= F.length(remaining_text))
    ).select(
        "block",
        "text",
        F.xxhash64(
            "bucket",
            reference_length,
            segment_index,
            F.substr(remaining_text, start + 1, end - start),
        ).alias("bucket"),
        (reference_length - (end - start)).alias("length"),
        F.concat(
            F.left(remaining_text, start), F.substr(remaining_text, end + 1)
        ).alias("rest"),
    )
