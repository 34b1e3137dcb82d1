"""Ranks, running totals, medians and value histories without global or oversized window partitions.

Large groups use a range-partitioned sort, which distributes even a single group or a single tied value across all
tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meritatlas.functions.text import collection_literal
from meritatlas.operators.frames import get_shuffle_partitions, materialize_with_totals
from meritatlas.operators.keyed import skew_aware_lookup_join, lookup_join
from meritatlas.scratch import materialize_with_count, materialize

# Maximum rows per window partition. Larger groups are split into chunks of this size or use a distributed sort.
STRETCH_ROWS = 250_000

Transform = Callable[[DataFrame], DataFrame]


def with_rank(
    rows: DataFrame, order_by: Sequence[Column | str], rank: str, *aggregates: Column
) -> DataFrame:
    """Add a global 1-based row number ordered by ``order_by``, plus the aliased ``aggregates`` over all rows.

    Each task numbers its own sorted range partition, and per-partition row counts give the global offsets. The
    partitions are materialized so that the numbering is stable after executor loss. The result is cheap to reread.
    """
    numbered = (
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    materialized = materialize_with_totals(numbered, *aggregates)
    partition_stats = sorted(
        materialized.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 0)
    rows_before = 0
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = rows_before + 1 - min_row_id
        rows_before += row_count

    offset = F.get(collection_literal(offsets, "array<bigint>"), F.col("_range"))
    return (
        materialized.withColumn("_serial", F.col("_serial") + offset)
        .withColumnRenamed("_serial", rank)
        .drop("_range")
    )


def with_group_rank(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    rank: str,
    *aggregates: Column,
) -> DataFrame:
    """Add a 1-based row number per group ordered by ``order_by``, plus the aliased ``aggregates`` per group."""
    ranked = with_rank(rows, [*group_by, *order_by], rank)
    group_stats = materialize(
        ranked.groupBy(*group_by).agg(F.min(rank).alias("_start"), *aggregates)
    )
    return (
        skew_aware_lookup_join(ranked, group_stats, group_by)
        .withColumn(rank, F.col(rank) - F.col("_start") + 1)
        .drop("_start")
    )


def sort_by_rank(
    ranked: DataFrame, rank: str, total: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Sort each group by ``rank``, deriving partition ids from the rank and ``total`` row count to avoid sampling."""
    num_partitions = get_shuffle_partitions(ranked)
    chunk_size = F.greatest(F.lit(STRETCH_ROWS), F.ceil(F.col(total) / num_partitions))
    partition_id = F.floor((F.col(rank) - 1) / chunk_size).cast("int")
    return ranked.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        *group_by, rank
    )


def with_running_total(
    ranked: DataFrame,
    group_by: Sequence[str],
    rank: str,
    amount: Column,
    running_total: str,
    total: str,
) -> DataFrame:
    """Add the ``running_total`` and ``total`` of ``amount`` per group, ordered by a global ``rank``.

    Each window covers one chunk of ranks, and the sum of the preceding chunks is then added as an offset.
    """
    chunked = ranked.withColumn("_stretch", F.floor(F.col(rank) / STRETCH_ROWS))
    chunk_keys = [*group_by, "_stretch"]
    group_window = Window.partitionBy(*group_by)
    chunk_sums = chunked.groupBy(*chunk_keys).agg(F.sum(amount).alias("_sum"))
    chunk_offsets = chunk_sums.select(
        *chunk_keys,
        (F.sum("_sum").over(group_window.orderBy("_stretch")) - F.col("_sum")).alias(
            "_carried"
        ),
        F.sum("_sum").over(group_window).alias(total),
    )
    cumulative_window = (
        Window.partitionBy(*chunk_keys)
        .orderBy(rank)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = lookup_join(
        chunked.withColumn(running_total, F.sum(amount).over(cumulative_window)),
        chunk_offsets,
        chunk_keys,
    )
    return with_offsets.withColumn(
        running_total, F.col(running_total) + F.col("_carried")
    ).drop("_stretch", "_carried")


def exact_medians(
    value_counts: DataFrame,
    group_by: Sequence[str],
    value: str,
    count: str,
    median: str,
) -> DataFrame:
    """Compute each group's exact median from materialized value counts.

    ``count`` names the frequency column. For an even total, the median is the mean of the two middle values.
    """

    def compute_in_memory(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*group_by).agg(
            F.percentile(value, 0.5, F.col(count)).alias(median)
        )

    def compute_with_distributed_sort(rows: DataFrame) -> DataFrame:
        ranked = with_rank(rows, [*group_by, value], "_place")
        cumulative_counts = with_running_total(
            ranked, group_by, "_place", F.col(count), "_upto", "_all"
        )
        doubled_start = (F.col("_upto") - F.col(count)) * 2
        doubled_end = F.col("_upto") * 2
        median_rows = cumulative_counts.filter(
            F.col("_all").between(doubled_start, doubled_end)
        )
        return median_rows.groupBy(*group_by).agg(F.avg(value).alias(median))

    return _apply_by_group_size(
        value_counts.select(*group_by, value, count),
        group_by,
        small=compute_in_memory,
        large=compute_with_distributed_sort,
    )


def build_value_history(
    events: DataFrame, key: str, value: str, event_time: str, tiebreaker: str
) -> DataFrame:
    """Build an SCD Type 2 history by collapsing each key's consecutive events with the same value into one row.

    ``events`` must be materialized. Returns the key, ``version`` (from 1), the value, ``valid_from``, ``valid_to``
    and ``events``. Hot keys use a self-join on row number instead of lag/lead to distribute work across all tasks.
    """

    def build_with_windows(rows: DataFrame) -> DataFrame:
        history_window = Window.partitionBy(key).orderBy(event_time, tiebreaker)
        ranked = rows.withColumns(
            {
                "_nth": F.row_number().over(history_window),
                "_events": F.count("*").over(Window.partitionBy(key)),
                "_before": F.lag(value).over(history_window),
            }
        )
        version_starts = ranked.filter(
            (F.col("_nth") == 1) | ~F.col(value).eqNullSafe(F.col("_before"))
        ).drop("_before")
        return version_starts.withColumns(
            {
                "version": F.row_number().over(history_window),
                "valid_to": F.lead(event_time).over(history_window),
                "_end": F.lead("_nth").over(history_window),
            }
        )

    def build_with_distributed_sort(rows: DataFrame) -> DataFrame:
        ranked = with_group_rank(
            rows, [key], [event_time, tiebreaker], "_nth", F.count("*").alias("_events")
        )
        previous_events = ranked.select(key, value, (F.col("_nth") + 1).alias("_nth"))
        version_starts = with_group_rank(
            lookup_join(ranked, previous_events, [key, "_nth", value], "left_anti"),
            [key],
            ["_nth"],
            "version",
        )
        next_versions = version_starts.select(
            key,
            (F.col("version") - 1).alias("version"),
            F.col(event_time).alias("valid_to"),
            F.col("_nth").alias("_end"),
        )
        return lookup_join(version_starts, next_versions, [key, "version"])

    return _apply_by_group_size(
        events, [key], small=build_with_windows, large=build_with_distributed_sort
    ).select(
        key,
        F.col("version").cast("int"),
        value,
        F.col(event_time).alias("valid_from"),
        "valid_to",
        (F.coalesce("_end", F.col("_events") + 1) - F.col("_nth")).alias("events"),
    )


def _apply_by_group_size(
    rows: DataFrame, group_by: Sequence[str], small: Transform, large: Transform
) -> DataFrame:
    """Apply the cheaper ``small`` transform to groups whose row count fits one task, and ``large`` to the rest."""
    group_sizes = rows.groupBy(*group_by).agg(F.count("*").alias("_rows"))
    large_groups, large_group_count = materialize_with_count(
        group_sizes.filter(F.col("_rows") > STRETCH_ROWS)
    )
    if not large_group_count:
        return small(rows)
    small_group_rows, large_group_rows = (
        skew_aware_lookup_join(rows, large_groups, group_by, how)
        for how in ("left_anti", "left_semi")
    )
    return small(small_group_rows).unionByName(large(large_group_rows))
