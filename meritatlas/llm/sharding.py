"""Cluster shards by multiple metadata columns, so that a filter on any of them skips most files.

Each column is quantised, rows are sorted along a Hilbert curve over the resulting grid, and the sorted rows are split
into equal-sized ranges. The grid and range boundaries are computed from metadata alone, so full rows are read and
shuffled once. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritatlas.functions.text import collection_literal
from meritatlas.llm.rows import with_cumulative_size, unwrap_rows, wrap_rows
from meritatlas.operators.frames import get_shuffle_partitions, with_column_once
from meritatlas.scratch import materialize

# Each column is quantised into 2 ** BITS_PER_DIMENSION cells.
BITS_PER_DIMENSION = 8
# The curve's transition table has n * 4 ** n entries for n columns.
MAX_DIMENSIONS = 6
# Number of curve buckets per task. Buckets are assigned to tasks by estimated data size.
PARTS_PER_TASK = 16


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    bits: int = BITS_PER_DIMENSION,
    bulk: Column | int = 1,
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard`` and ``slot``, the zero-based row number per shard in curve order.

    ``dimensions`` names columns of any sortable type; nulls sort first. Shard row counts differ by at most one, so some
    shards are empty if there are too few rows. Rows in the same grid cell are ordered by a hash of ``doc_id``; a cell
    or a set of duplicate rows may be split across shards. Text content is ignored. Existing output columns are
    replaced, and empty input returns no rows. ``docs`` is read more than once.

    Clustering may put the longest texts in the same partition. Pass a cheap row size estimate as ``bulk`` to avoid
    task skew; it does not affect the result.
    """
    axes = {f"axis_{i}": F.col(name) for i, name in enumerate(dimensions)}
    rows = wrap_rows(
        docs,
        lot=F.xxhash64("doc_id"),
        bulk=F.greatest(F.lit(bulk).cast("bigint"), F.lit(1)),
        **axes,
    )
    indexed = with_column_once(
        rows,
        "curve_index",
        hilbert_index(_bucket_by_rank(rows, list(axes), bits), bits),
    )
    keyed = indexed.withColumn("place", F.col("curve_index") + F.col("lot") / 2.0**64)

    num_partitions = get_shuffle_partitions(docs)
    partition_id, row_counts = _plan_range_partitions(
        materialize(keyed.select("place", "bulk")), num_partitions
    )
    sorted_rows = (
        keyed.withColumn("task", partition_id)
        .repartitionById(num_partitions, "task")
        .sortWithinPartitions("curve_index", "lot")
    )
    # The low 33 bits of monotonically_increasing_id() hold the row number within the partition.
    rank = (
        collection_literal([0, *accumulate(row_counts)], "array<bigint>")[F.col("task")]
        + F.monotonically_increasing_id() % 2**33
    )
    ranked = sorted_rows.withColumn("rank", rank)
    sharded = ranked.withColumn(
        "shard",
        F.expr(f"CAST(rank * {num_shards} DIV {max(sum(row_counts), 1)} AS INT)"),
    )
    slot = F.expr(
        f"rank - (shard * {sum(row_counts)}L + {num_shards - 1}) DIV {num_shards}"
    )
    return unwrap_rows(sharded.withColumn("slot", slot), "curve_index", "shard", "slot")


def write_shards(sharded_docs: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by shard to a new ``path``, with each file in curve order, and read it back."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
    return sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)


def build_manifest(written_docs: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """List each ``file`` from ``write_shards`` with its ``shard``, count of ``rows`` and per-dimension min/max ``extent``."""
    column_stats = (
        F.struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    )
    file_path = written_docs.metadataColumn("_metadata")["file_path"].alias("file")
    return written_docs.groupBy(file_path, "shard").agg(
        F.count("*").alias("rows"), F.struct(*column_stats).alias("extent")
    )


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Compute a grid point's Hilbert index using a transition table, consuming one bit per axis at each step."""
    if not 0 < len(coordinates) <= MAX_DIMENSIONS or len(coordinates) * bits > 63:
        raise ValueError(
            f"A curve takes 1 to {MAX_DIMENSIONS} dimensions, with at most 63 bits together"
        )
    num_corners = 2 ** len(coordinates)
    digits, next_states = (
        collection_literal(table, "array<int>")
        for table in _build_transition_table(len(coordinates))
    )

    def apply_transition(acc: Column, level: Column) -> Column:
        corner = sum(
            F.getbit(acc["point"][axis], level) * 2**axis
            for axis in range(len(coordinates))
        )
        transition = acc["state"] * num_corners + corner
        index = acc["index"] * num_corners + digits[transition]
        return F.struct(
            acc["point"].alias("point"),
            index.alias("index"),
            next_states[transition].alias("state"),
        )

    initial = F.struct(
        F.array(*coordinates).alias("point"),
        F.expr("0L").alias("index"),
        F.lit(0).alias("state"),
    )
    return F.aggregate(
        F.sequence(F.lit(bits - 1), F.lit(0)), initial, apply_transition
    )["index"]


def _build_transition_table(num_dims: int) -> tuple[list[int], list[int]]:
    """Return the Hilbert index digit and next state for each state and sub-cube (Hamilton, 2006).

    A state encodes the corner at which the curve enters a cube and the axis along which it crosses the cube.
    """
    num_corners = 2**num_dims
    gray_codes = [digit ^ digit >> 1 for digit in range(num_corners)]

    def rotate_left(corner: int, shift: int) -> int:
        return (corner * (num_corners + 1) >> -shift % num_dims) % num_corners

    digits, next_states = [], []
    for entry, axis, corner in product(
        range(num_corners), range(num_dims), range(num_corners)
    ):
        digit = gray_codes.index(rotate_left(corner ^ entry, -axis - 1))
        odd_digit = digit - 1 | 1
        inner_entry, axis_offset = (
            (gray_codes[odd_digit - 1], (odd_digit ^ odd_digit + 1).bit_length() - 1)
            if digit
            else (0, 0)
        )
        digits.append(digit)
        next_states.append(
            (entry ^ rotate_left(inner_entry, axis + 1)) * num_dims
            + (axis + axis_offset + 1) % num_dims
        )
    return digits, next_states


def _plan_range_partitions(
    sort_keys: DataFrame, num_partitions: int
) -> tuple[Column, list[int]]:
    """Split ``place`` into ranges balanced by ``bulk``. Return the partition id column and per-partition row counts."""
    num_buckets = PARTS_PER_TASK * num_partitions
    percentiles = collection_literal(
        [bucket / num_buckets for bucket in range(num_buckets)], "array<double>"
    )
    lower_bounds = (
        sort_keys.agg(
            F.percentile_approx("place", percentiles, 4 * num_buckets)
        ).first()[0]
        or []
    )
    bucket = _binary_search_floor(
        collection_literal(lower_bounds, "array<double>"),
        F.col("place"),
        num_buckets.bit_length(),
    )
    bucket_stats = sorted(
        sort_keys.groupBy(bucket)
        .agg(F.count("*"), F.sum("bulk").alias("bulk"))
        .collect()
    )

    partition_ids = [0] * num_buckets
    row_counts = [0] * num_partitions
    running_size = 0
    total_size = sum(row.bulk for row in bucket_stats)
    for bucket_id, num_rows, bucket_size in bucket_stats:
        partition_ids[bucket_id] = running_size * num_partitions // total_size
        row_counts[partition_ids[bucket_id]] += num_rows
        running_size += bucket_size
    return collection_literal(partition_ids, "array<int>")[bucket], row_counts


def _bucket_by_rank(rows: DataFrame, axes: Sequence[str], bits: int) -> list[Column]:
    """Quantise each axis into cells by exact global rank, so that skewed values still spread across the grid."""
    counts = rows.groupingSets([[axis] for axis in axes], *axes).agg(
        F.grouping_id().alias("set"), F.count("*").alias("size")
    )
    # The cumulative sum runs over the axes in sequence, and each axis's counts add up to the input row count.
    row_count_sql = f"(total DIV {len(axes)})"
    cell = F.expr(
        f"(2 * ((upto - size) % {row_count_sql}) + size) * {2**bits} DIV (2 * {row_count_sql})"
    ).alias("cell")
    cell_minimums = (
        with_cumulative_size(counts, "set", *axes)
        .groupBy(cell)
        .agg(*(F.min(axis).alias(axis) for axis in axes))
        .collect()
    )

    def quantise_axis(axis: str) -> Column:
        # Each cell's minimum value; empty cells are backfilled from the next non-empty cell.
        lower_bounds = [None] * 2**bits
        for row in sorted(cell_minimums, reverse=True):
            if row[axis] is not None:
                lower_bounds[: row.cell + 1] = [row[axis]] * (row.cell + 1)
        return _binary_search_floor(F.lit(lower_bounds), F.col(axis), bits)

    return [quantise_axis(axis) for axis in axes]


def _binary_search_floor(lower_bounds: Column, value: Column, bits: int) -> Column:
    """Return the index of the last bound <= ``value``, or 0 if there is none or ``value`` is null.

    ``lower_bounds`` must be sorted and hold at most ``2 ** bits`` values; trailing nulls are allowed.
    """

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(lower_bounds, index + step) <= value, index + step
        ).otherwise(index)

    return F.aggregate(
        F.lit([2**level for level in reversed(range(bits))]), F.lit(0), advance
    )
