"""Materialize intermediate tables in the cluster's shared directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Thread

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from meritatlas.sources.filesystem import get_filesystem_and_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
OBSERVATION_WAIT_S = 10.0

# Paths written by ``materialize`` in the innermost ``discarding_steps`` block.
_intermediate_paths: ContextVar[list[str]] = ContextVar("written_steps")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode may fall back to a temporary directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="meritatlas-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{get_shared_folder(spark)}/meritatlas-{app_id}/{purpose}-{uuid.uuid4().hex}"
    )


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a unique intermediate table path, registered for cleanup by the enclosing ``discarding_steps`` block."""
    path = new_scratch_path(spark, "step")
    _intermediate_paths.get([]).append(path)
    return path


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new directory and return a DataFrame that reads it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage.

    Unlike an RDD checkpoint, a Parquet table allows column pruning downstream and gives the optimizer an
    accurate size, so that size estimates do not compound in loops.
    """
    return write_table(rows, new_intermediate_path(rows.sparkSession))


def materialize_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, Row]:
    """Materialize ``rows`` and compute the named aggregates in ``metrics`` in the same pass."""
    observation, observed_metrics = Observation(), {}
    materialized = materialize(rows.observe(observation, *metrics))
    # Metrics arrive via Spark's event queue, which drops events under load. Fall back to aggregating the table.
    metrics_thread = Thread(
        target=lambda: observed_metrics.update(observation.get), daemon=True
    )
    metrics_thread.start()
    metrics_thread.join(OBSERVATION_WAIT_S)
    return materialized, (
        Row(**observed_metrics)
        if observed_metrics
        else materialized.agg(*metrics).first()
    )


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized, metrics = materialize_with_metrics(rows, F.count("*").alias("rows"))
    return materialized, metrics.rows


@contextmanager
def discarding_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables that ``materialize`` wrote inside the block.

    A job's result may depend on these tables, so it must be written or consumed inside the block.
    """
    paths: list[str] = []
    token = _intermediate_paths.set(paths)
    try:
        yield
    finally:
        _intermediate_paths.reset(token)
        for path in paths:
            fs, hadoop_path = get_filesystem_and_path(spark, path)
            fs.delete(hadoop_path, True)
