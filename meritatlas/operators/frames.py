"""Helpers for controlling a DataFrame's query plan."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritatlas.scratch import materialize, materialize_with_metrics


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate ``value`` only once per row.

    Predicate pushdown inlines projected expressions into a filter, once per reference.
    Spark cannot inline the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def with_totals(df: DataFrame, *totals: Column) -> DataFrame:
    """Add named global aggregates to every row. Reads ``df`` twice, so it should be cheap to recompute."""
    return df.withColumn("_totals", df.agg(F.struct(*totals)).scalar()).select(
        *df.columns, "_totals.*"
    )


def materialize_with_totals(df: DataFrame, *totals: Column) -> DataFrame:
    """Add aggregates like ``with_totals``, but compute an expensive ``df`` only once. The result is cheap to reread."""
    if not totals:
        return materialize(df)
    materialized, metrics = materialize_with_metrics(df, *totals)
    schema = materialized.agg(*totals).schema
    return materialized.withColumns(
        {
            field.name: F.lit(metrics[field.name]).cast(field.dataType)
            for field in schema
        }
    )


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), parts)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions before adaptive query execution (AQE) coalesces any."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold. Does not trigger a job."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        threshold >= 0
        and int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` with a fixed count, so AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(get_shuffle_partitions(df), *keys)


def ensure_parallelism(scan: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan whose splits would use at most half the cluster's cores. Larger scans are not shuffled."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(cores, *keys)
        if scan.rdd.getNumPartitions() <= cores / 2
        else scan
    )
