"""Single-linkage clustering with a distance threshold, without enumerating all linked point pairs.

The grid is fine enough that all points in a cell are linked, so the graph's nodes are cells, each with a bounded
number of neighbors. Two cells are linked if any pair of their points is. A sample from each cell is checked first;
cells are subdivided only if the samples show no link and their bounding boxes are still within range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritatlas.functions.geo import (
    chord_limit,
    to_grid_cell,
    to_cartesian,
    squared_chord,
    squared_box_distance,
    z_order,
)
from meritatlas.operators.frames import union_all
from meritatlas.operators.graphs import connected_components
from meritatlas.operators.grid import (
    FINEST_SIDE_M,
    SUBDIVISION,
    bounding_box,
    cell_side_for_diameter,
    explode_nearby_cells,
)
from meritatlas.operators.keyed import (
    skew_aware_lookup_join,
    get_first_n_per_key,
    lookup_join,
)
from meritatlas.scratch import materialize, materialize_with_metrics

# Number of points sampled from a cell before it is subdivided.
SAMPLES_PER_CELL = 12


def with_cluster(
    points: DataFrame, max_distance_m: int, samples: int = SAMPLES_PER_CELL
) -> DataFrame:
    """Add ``cluster``, each row's connected component when points within ``max_distance_m`` metres are linked.

    The input must have ``latitude`` and ``longitude``, and is read twice.
    """
    cell_side = cell_side_for_diameter(max_distance_m)
    distinct_points = points.select("latitude", "longitude").distinct()
    z_index = z_order(F.col("latitude"), F.col("longitude"))
    positions = materialize(
        distinct_points.select(to_cartesian().alias("at"), z_index.alias("curve"))
    )
    cells = materialize(_summarize_cubes(positions, cell_side, samples))
    components = connected_components(
        _find_linked_cells(
            positions, cells, cell_side, chord_limit(max_distance_m), samples
        )
    )
    labels = lookup_join(
        cells.select("summary.cube", "summary.node"), components, ["node"]
    )
    clusters = labels.select("cube", F.coalesce("component", "node").alias("cluster"))
    return skew_aware_lookup_join(
        points.withColumn("cube", to_grid_cell(to_cartesian(), cell_side)),
        clusters,
        ["cube"],
    ).drop("cube")


def _find_linked_cells(
    positions: DataFrame, cells: DataFrame, cell_side: float, reach: float, samples: int
) -> DataFrame:
    """Return edges ``a``, ``b`` between cells that have a pair of points at a chord distance below ``reach``."""
    left, right = F.col("left"), F.col("right")
    boxes_in_range = (
        squared_box_distance(left["low"], left["high"], right["low"], right["high"])
        < reach**2
    )
    samples_in_range = F.exists(
        left["samples"],
        lambda p: F.exists(right["samples"], lambda q: squared_chord(p, q) < reach**2),
    )
    has_unsampled_points = F.greatest(left["spots"], right["spots"]) > samples

    pairs = _neighboring_cube_pairs(cells, reach)
    edge_dfs = []
    while True:
        candidates = (
            pairs.filter(boxes_in_range)
            .withColumn("is_linked", samples_in_range)
            .filter(F.col("is_linked") | has_unsampled_points)
        )
        link_results = candidates.select(
            "a", "b", "is_linked", left["cube"].alias("l"), right["cube"].alias("r")
        )
        evaluated_pairs, metrics = materialize_with_metrics(
            link_results, F.count_if(~F.col("is_linked")).alias("in_doubt")
        )
        edge_dfs.append(evaluated_pairs.filter("is_linked").select("a", "b"))
        unresolved_pairs = evaluated_pairs.filter(~F.col("is_linked")).join(
            edge_dfs[-1], ["a", "b"], "left_anti"
        )
        if not metrics.in_doubt or unresolved_pairs.isEmpty():
            return union_all(edge_dfs)

        unresolved_cells = unresolved_pairs.select(
            F.explode(F.array("l", "r")).alias("open")
        )
        positions = materialize(
            positions.join(
                unresolved_cells,
                to_grid_cell(F.col("at"), cell_side) == F.col("open"),
                "left_semi",
            )
        )
        if cell_side < FINEST_SIDE_M:
            return union_all(
                [
                    *edge_dfs,
                    _link_cells_brute_force(
                        unresolved_pairs, positions, cell_side, reach
                    ),
                ]
            )
        subcell_summaries = _summarize_cubes(
            positions, cell_side / SUBDIVISION, samples
        )
        subcells = materialize(
            subcell_summaries.select(
                to_grid_cell(F.col("summary.low"), cell_side).alias("whole"), "summary"
            )
        )
        pairs = unresolved_pairs.join(subcells.toDF("l", "left"), "l").join(
            subcells.toDF("r", "right"), "r"
        )
        cell_side /= SUBDIVISION


def _link_cells_brute_force(
    unresolved_pairs: DataFrame, positions: DataFrame, cell_side: float, reach: float
) -> DataFrame:
    """Resolve cell pairs ``l``, ``r`` too small to subdivide by comparing all of their few distinct positions."""
    cell_positions = positions.select(
        to_grid_cell(F.col("at"), cell_side), "at"
    ).distinct()
    point_pairs = unresolved_pairs.join(cell_positions.toDF("l", "here"), "l").join(
        cell_positions.toDF("r", "there"), "r"
    )
    return (
        point_pairs.filter(squared_chord(F.col("here"), F.col("there")) < reach**2)
        .select("a", "b")
        .distinct()
    )


def _summarize_cubes(positions: DataFrame, cell_side: float, samples: int) -> DataFrame:
    """Return one ``summary`` per non-empty cell: its index, ``node`` ID, point count, bounding box and samples.

    The node ID is the cell's minimum Z-order value, so neighbors usually have nearby IDs. Two cells can share an
    ID only if they have points centimetres apart, in which case they are linked anyway.
    """
    binned_df = positions.withColumn("cube", to_grid_cell(F.col("at"), cell_side))
    cell_stats = binned_df.groupBy("cube").agg(
        F.min("curve").alias("node"),
        F.count("*").alias("spots"),
        *bounding_box(F.col("at")),
    )
    sampled_df = get_first_n_per_key(binned_df, ["cube"], [F.xxhash64("at")], samples)
    joined_df = cell_stats.join(
        sampled_df.groupBy("cube")
        .agg(F.collect_list("at").alias("samples"))
        .hint("merge"),
        "cube",
    )
    return joined_df.select(F.struct(*joined_df.columns).alias("summary"))


def _neighboring_cube_pairs(summaries: DataFrame, reach: float) -> DataFrame:
    """Return the unique pairs of cells that share a small grid block when one is padded by ``reach``."""
    block_side = 4 * reach
    left_df = summaries.toDF("left")
    # Each cell is assigned to the block of its low corner, which is less than ``reach`` from all its points.
    exploded_df = explode_nearby_cells(
        left_df, F.col("left.low"), F.col("left.low"), 2 * reach, block_side, "block"
    )
    right_df = summaries.toDF("right").withColumn(
        "block", to_grid_cell(F.col("right.low"), block_side)
    )
    pairs = exploded_df.join(right_df, "block").withColumns(
        {"a": F.col("left.node"), "b": F.col("right.node")}
    )
    return pairs.filter(F.col("a") < F.col("b"))
