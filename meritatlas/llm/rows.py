"""Helpers for passing input columns through an operator without name collisions, sampling and cumulative sums."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meritatlas.functions.text import collection_literal
from meritatlas.operators.frames import get_shuffle_partitions
from meritatlas.operators.keyed import skew_aware_lookup_join
from meritatlas.operators.ordering import with_rank
from meritatlas.scratch import materialize_with_count, materialize

ROW_KEY = ("doc_id", "serial")


def wrap_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add the given ``columns``."""
    return rows.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items()),
    )


def unwrap_rows(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the struct from ``wrap_rows`` and append ``result_cols``, replacing any columns of the same name."""
    passthrough_cols = (
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    )
    return rows.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def materialize_with_serial(
    rows: DataFrame, **columns: Column
) -> tuple[DataFrame, int]:
    """Wrap, materialize and count the rows, adding a unique ``serial`` that is stable across retries."""
    return materialize_with_count(
        wrap_rows(rows, **columns).withColumn("serial", F.monotonically_increasing_id())
    )


def wrap_with_row_key(docs: DataFrame, **columns: Column) -> DataFrame:
    """Wrap the documents and add a ``ROW_KEY`` that is stable across reads, so results can be joined back on it.

    Only rows with a duplicate ``doc_id`` are materialized and assigned a unique ``serial``.
    """
    rows = wrap_rows(docs, doc_id=F.col("doc_id"), serial=F.expr("0L"), **columns)
    duplicate_ids, num_duplicate_ids = materialize_with_count(
        docs.groupBy("doc_id").count().filter(F.col("count") > 1)
    )
    if not num_duplicate_ids:
        return rows
    unique_rows, duplicate_rows = (
        skew_aware_lookup_join(rows, duplicate_ids, ["doc_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.unionByName(
        materialize(
            duplicate_rows.withColumn("serial", F.monotonically_increasing_id())
        )
    )


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, evaluating it once per row regardless of downstream filters."""
    expanded = rows.select(F.struct("*").alias("row"), F.inline(F.array(struct_col)))
    return unwrap_rows(expanded, *expanded.columns[1:])


def sample_by_hash(
    rows: DataFrame, num_rows: int, sample_size: int, *keys: str
) -> DataFrame:
    """Sample at most ``sample_size`` of the ``num_rows`` rows, taking those with the lowest hash of ``keys``.

    Rows are prefiltered by hash before sorting; otherwise every task would send ``sample_size`` rows to the final merge.
    """
    key_hash = F.xxhash64(*keys)
    fraction = (2 * sample_size + 100) / max(num_rows, 1)
    return (
        rows.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash)
        .limit(sample_size)
    )


def with_cumulative_size(rows: DataFrame, *order_by: str) -> DataFrame:
    """Add the inclusive cumulative sum of ``size`` as ``upto``, and the grand total as ``total``.

    Ranked rows are split into a few equal-sized buckets per task, regardless of key skew. Per-bucket sums provide each
    bucket's starting offset.
    """
    num_buckets = 4 * get_shuffle_partitions(rows)
    ranked = with_rank(
        rows,
        order_by,
        "rank",
        F.count("*").alias("ranks"),
        F.sum("size").alias("total"),
    )
    bucketed = ranked.withColumn(
        "part", F.expr(f"CAST((rank - 1) * {num_buckets} DIV ranks AS INT)")
    )
    bucket_sums = dict(bucketed.groupBy("part").sum("size").collect())
    offsets = collection_literal(
        [
            *accumulate(
                (bucket_sums.get(bucket, 0) for bucket in range(num_buckets)), initial=0
            )
        ],
        "array<bigint>",
    )
    running_window = (
        Window.partitionBy("part")
        .orderBy("rank")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return bucketed.select(
        *rows.columns,
        (offsets[F.col("part")] + F.sum("size").over(running_window)).alias("upto"),
        "total",
    )
