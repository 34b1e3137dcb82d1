"""Joins and per-key deduplication that handle data skew from hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meritatlas.operators.frames import is_broadcastable, get_shuffle_partitions
from meritatlas.scratch import (
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)

# A key with at most this many rows on one side of a join has a bounded fan-out per row of the other side.
SMALL_ROW_LIMIT = 8
# Maximum number of keys to broadcast. They are sent as 8-byte hashes, regardless of key length.
BROADCAST_KEYS = 1_000_000
# Maximum number of keys treated as hot. Their lookup rows are broadcast.
MAX_HOT_KEYS = 10_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, using null-safe equality.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits a hot key of
    ``df`` across tasks. It can split only when both sides are shuffled for the join itself. The null-safe
    condition forces that shuffle, whereas plain equality would reuse the partitioning of a freshly aggregated table.

    AQE detects skew by compressed size, so it misses a hot key whose rows are identical in all columns read.
    Aggregate such rows before the join, or use ``skew_aware_lookup_join``.

    A small lookup table derived from a large one should be materialized first, so that Spark knows its size in
    time to avoid shuffling ``df``.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def skew_aware_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    costly: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Run ``lookup_join`` with a broadcast join for hot keys, so they are never shuffled regardless of skew settings.

    Unless one side is broadcastable, both are read more than once; set ``costly`` to materialize an expensive
    ``df`` first. With ``strict``, the join reads each side only once unless a key is actually hot.
    """
    if is_broadcastable(lookup_df) or is_broadcastable(df):
        return lookup_join(df, lookup_df, keys, how)
    df = materialize(df) if costly else df
    is_hot = (
        build_hot_key_predicate(df, keys, strict=True)
        if strict
        else build_hot_key_predicate(df, keys)
    )
    hot_df = lookup_join(
        df.filter(is_hot), F.broadcast(lookup_df.filter(is_hot)), keys, how
    )
    return hot_df.unionByName(lookup_join(df.filter(~is_hot), lookup_df, keys, how))


def build_hot_key_predicate(
    df: DataFrame, keys: Sequence[str], strict: bool = False
) -> Column:
    """Build a predicate matching every key with more than half the rows of an average shuffle partition.

    Uses a single-pass frequent-items sketch, which may give false positives but at most ``MAX_HOT_KEYS`` keys.
    With ``strict``, a larger sketch also estimates counts and excludes all keys below half the hot-key threshold.
    """
    keys_sql = ", ".join(
        f"CAST({key} AS {df.schema[key].dataType.simpleString()})" for key in keys
    )
    hashed_df = df.selectExpr(f"xxhash64({keys_sql}) AS hash")
    max_keys = min(2 * get_shuffle_partitions(df), MAX_HOT_KEYS)
    if strict:
        # With six counters per key, the sketch never undercounts, and overcounts by less than half the threshold.
        top_k, row_count = hashed_df.selectExpr(
            f"approx_top_k(hash, {max_keys}, {6 * max_keys})", "count(*)"
        ).first()
        hashes = [value for value, count in top_k if count * max_keys > row_count]
    else:
        (hashes,) = hashed_df.freqItems(["hash"], 1 / max_keys).first()
    return (
        F.expr(
            f"xxhash64({keys_sql}) IN ({', '.join(f'{value}L' for value in hashes)})"
        )
        if hashes
        else F.lit(False)
    )


def prefilter_if_few_keys(
    df: DataFrame, key: Column | str, keys_df: DataFrame, max_keys: int | None
) -> DataFrame:
    """Drop rows whose ``key`` is not in the single-column ``keys_df``, ahead of a join or aggregation.

    ``max_keys`` is a known upper bound on its row count. If it is None or too large to broadcast, no rows are dropped.
    """
    if max_keys is None or max_keys > BROADCAST_KEYS:
        return df
    hashes = keys_df.select(F.xxhash64(*keys_df.columns).alias("_wanted"))
    return df.join(
        F.broadcast(hashes), F.xxhash64(key) == F.col("_wanted"), "left_semi"
    )


class ProbeResult(NamedTuple):
    """Rows split by whether ``key`` is in a lookup table. ``hits`` include its columns; ``misses`` are materialized."""

    key: str
    hits: DataFrame
    misses: DataFrame
    missed_rows: int

    def completed(self, new_entries: DataFrame) -> DataFrame:
        """Join the misses to ``new_entries`` and union the result with the hits."""
        enriched_misses = skew_aware_lookup_join(
            self.misses, new_entries, [self.key], strict=True
        )
        return self.hits.unionByName(enriched_misses, allowMissingColumns=True)


def probe_table(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    max_rows: int | None = None,
    costly: bool = False,
) -> ProbeResult:
    """Split ``df`` into hits and misses with one lookup join, so that only the misses need further processing.

    If ``max_rows`` is a small bound on the size of ``df``, the lookup table is scanned but not shuffled. Misses are
    read several times, so they are materialized separately when those reads would otherwise scan mostly hits.
    """
    entries = prefilter_if_few_keys(
        lookup_df, key, df.select(key), max_rows
    ).withColumn("_found", F.lit(True))
    is_miss = F.col("_found").isNull()
    count_exprs = F.count_if(~is_miss).alias("hits"), F.count_if(is_miss).alias(
        "misses"
    )
    joined_df, metrics = materialize_with_metrics(
        skew_aware_lookup_join(df, entries, [key], costly=costly, strict=True),
        *count_exprs,
    )
    hits = joined_df.filter(~is_miss).drop("_found")
    misses = joined_df.filter(is_miss).select(*df.columns)
    if not metrics.misses:
        # An explicitly empty relation lets Spark skip scanning anything it is joined to.
        misses = misses.limit(0)
    elif metrics.misses < metrics.hits and not is_broadcastable(joined_df):
        misses = materialize(misses)
    return ProbeResult(key, hits, misses, metrics.misses)


def probe_misses(df: DataFrame, lookup_df: DataFrame, key: str) -> ProbeResult:
    """Like ``probe_table``, but materialize only the misses. Use when ``df`` is cheap and hits are read only once."""
    misses, miss_count = materialize_with_count(
        skew_aware_lookup_join(df, lookup_df.select(key), [key], "left_anti")
    )
    return ProbeResult(
        key, skew_aware_lookup_join(df, lookup_df, [key], "inner"), misses, miss_count
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], *aggs: Column
) -> DataFrame:
    """Return each key's last row in ascending ``order_by`` order, with optional aggregates over all its rows."""
    return _deduplicate_by_key(
        df, keys, F.max_by(_non_key_struct(df, keys), F.struct(*order_by)), aggs
    )


def get_earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], *aggs: Column
) -> DataFrame:
    """Return each key's first row in ascending ``order_by`` order, with optional aggregates over all its rows."""
    return _deduplicate_by_key(
        df, keys, F.min_by(_non_key_struct(df, keys), F.struct(*order_by)), aggs
    )


def get_first_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return each key's first ``n`` rows, numbered in ``nth``. Spark also applies small limits before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("nth", row_number).filter(F.col("nth") <= n)


def find_high_fanout_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], max_pairs: int
) -> DataFrame:
    """Return the join keys that have many rows on both sides and would produce more than ``max_pairs`` pairs."""

    def count_frequent_keys(df: DataFrame, count_col: str) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(F.count("*").cast("double").alias(count_col))
            .filter(F.col(count_col) > SMALL_ROW_LIMIT)
        )

    key_counts = count_frequent_keys(left, "left_rows").join(
        count_frequent_keys(right, "right_rows"), list(keys)
    )
    return key_counts.filter(
        F.col("left_rows") * F.col("right_rows") > max_pairs
    ).select(*keys)


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*(name for name in df.columns if name not in keys))


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], row_selector: Column, aggs: Sequence[Column]
) -> DataFrame:
    """Deduplicate with an aggregation rather than a window, so each task shuffles only one row per key.

    Spark uses a sort-based aggregation, which is several times faster if the first key has the highest cardinality.
    """
    deduplicated_df = df.groupBy(*keys).agg(row_selector.alias("_chosen"), *aggs)
    value_cols = (
        f"_chosen.{name}" for name in df.columns if name not in deduplicated_df.columns
    )
    return deduplicated_df.select(
        *keys, *value_cols, *deduplicated_df.columns[len(keys) + 1 :]
    )
