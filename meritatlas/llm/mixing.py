"""Mixing sources to target weights, where a document may belong to several sources.

Documents with the same set of sources form a pattern. A minimum-cost flow allocates each pattern's words to the source
quotas. A pattern's marginal cost increases with use, so shared documents are assigned where they avoid the most
repetition. Each pattern's documents are then given cumulative offsets in a seeded order, repeated once per pass, and
each source is assigned a contiguous segment of that range.

Sources that share no document, directly or transitively, form separate networks, which are solved in parallel on the
executors. Neither sources nor patterns are collected to the driver.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meritatlas.functions.text import collection_literal
from meritatlas.llm.flow import Edge, solve_min_cost_flow
from meritatlas.llm.rows import (
    ROW_KEY,
    wrap_with_row_key,
    with_cumulative_size,
    unwrap_rows,
)
from meritatlas.operators.graphs import connected_components
from meritatlas.operators.keyed import skew_aware_lookup_join, lookup_join
from meritatlas.operators.ordering import with_rank
from meritatlas.scratch import materialize, materialize_with_metrics

BUDGET = 1.5
MAX_PASSES = 2
# Number of increasing cost tiers in each pass over a pattern.
COST_STEPS = 4
# Each network of overlapping sources is solved in one task. Exceeding this many (pattern, source) pairs is an error.
MAX_NETWORK = 1_000_000

Source = str | None
Pattern = tuple[Source, ...]
Weights = Mapping[Source, float] | Sequence[float]

_SEGMENT_TYPE = pa.struct(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_PLAN_SCHEMA = pa.schema(
    {
        "pattern": pa.string(),
        "origin": pa.int64(),
        "supply": pa.int64(),
        "stretches": pa.list_(_SEGMENT_TYPE),
    }
)


def plan_mix(
    docs: DataFrame,
    size: Column,
    sources: Column,
    weights: Weights,
    budget: float = BUDGET,
    max_passes: int = MAX_PASSES,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each document, given its ``size`` and its array of ``sources``.

    ``budget`` times the total document size is split among the sources by ``weights``: either a mapping, in which
    missing sources have weight 0, or a list cycled over the sources in code point order, nulls last. Each target is
    capped at ``max_passes`` times its source's size, and the excess is redistributed to the other sources.

    Adds ``copies``, at most ``max_passes``, and ``shares``: for each of the document's sources, its name (``source``),
    ``source_size``, ``target`` and the ``copies`` sampled for it. Documents are never split, so a source can miss its
    target by up to one document per pattern, and by more only if shared documents cannot satisfy all the targets that
    depend on them.

    A null or empty array is treated as the null source. A null or negative size counts as 0, and such documents are
    never sampled. Results are deterministic for a given ``seed``, except for ties between rows with the same id, size
    and sources. Existing ``copies`` or ``shares`` columns are replaced, and empty input returns no rows. ``docs`` is
    evaluated more than once, so it should be cheap to recompute.
    """
    source_names = F.sort_array(F.array_distinct(sources.cast("array<string>")))
    pattern = F.when(F.size(source_names) > 0, F.to_json(source_names)).otherwise(
        "[null]"
    )
    sort_hash = F.xxhash64(F.lit(seed), "doc_id")
    wrapped = wrap_with_row_key(
        docs,
        pattern=pattern,
        size=F.greatest(size.cast("bigint"), F.lit(0)),
        lot=sort_hash,
    )
    doc_metadata = materialize(wrapped.drop("row"))
    doc_offsets = materialize(
        with_cumulative_size(doc_metadata, "pattern", "lot", "size", "serial").drop(
            "lot", "total"
        )
    )

    patterns = doc_offsets.groupBy("pattern").agg(
        F.sum("size").alias("supply"), F.expr("min(upto - size)").alias("origin")
    )
    pattern_sources, metrics = materialize_with_metrics(
        patterns.withColumn("source", F.explode(_parse_pattern_sources())),
        F.expr("zeroifnull(max(origin + supply))").alias("size"),
        F.count_if(F.size(_parse_pattern_sources()) > 1).alias("shared"),
    )
    source_sizes = pattern_sources.groupBy("source").agg(
        F.sum("supply").alias("source_size")
    )
    targets = compute_source_targets(
        source_sizes, weights, Fraction(budget) * metrics.size, max_passes
    )
    networks = _with_network(
        skew_aware_lookup_join(pattern_sources, targets, ["source"]),
        overlapping=metrics.shared > 0,
    )
    plan = networks.groupBy("network").applyInArrow(
        lambda rows: _plan_segments(rows, max_passes), from_arrow_schema(_PLAN_SCHEMA)
    )

    planned = skew_aware_lookup_join(
        doc_offsets, materialize(plan), ["pattern"], "inner"
    )
    shares = planned.select(
        *ROW_KEY, F.transform("stretches", _count_segment_copies).alias("shares")
    )
    copies = F.aggregate("shares.copies", F.expr("0L"), lambda acc, x: acc + x)
    return unwrap_rows(
        lookup_join(wrapped, shares, ROW_KEY, "inner").withColumn("copies", copies),
        "copies",
        "shares",
    )


def apply_mix_plan(planned: DataFrame) -> DataFrame:
    """Repeat each row of the ``plan_mix`` output ``copies`` times and drop the plan columns."""
    repeated = planned.select(
        F.inline(F.array_repeat(F.struct("*"), F.col("copies").cast("int")))
    )
    return repeated.drop("copies", "shares")


def compute_source_targets(
    source_sizes: DataFrame, weights: Weights, total: Fraction, max_passes: int
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``target``, its weighted share of ``total``.

    Uses water-filling: the level, in words per unit of weight, rises until no more sources reach their cap. Each
    iteration collects one aggregate row per distinct weight.
    """
    weighted = _with_weight(source_sizes, weights)
    cap = F.col("source_size") * max_passes
    level = 0.0
    while True:
        is_capped = cap <= F.col("weight") * level
        aggregates = F.count_if(~is_capped).alias("open"), F.sum(
            F.when(is_capped, cap).otherwise(0)
        ).alias("given")
        weight_groups = (
            weighted.where(F.col("weight") > 0)
            .groupBy("weight")
            .agg(*aggregates)
            .collect()
        )
        uncapped_weight = sum(
            Fraction(group.weight) * group.open for group in weight_groups
        )
        next_level = (
            float(
                (total - sum(group.given for group in weight_groups)) / uncapped_weight
            )
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return weighted.select(
                "source",
                "source_size",
                F.least(cap, F.col("weight") * level).alias("target"),
            )
        level = next_level


def allocate_supplies(
    supplies: Mapping[Pattern, int], quotas: Mapping[Source, int], max_passes: int
) -> dict[tuple[Pattern, Source], int]:
    """Allocate each pattern's words to its sources, filling the quotas with minimal repetition."""
    super_source, sink = object(), object()
    allocation_edges = [
        Edge(pattern, source, max_passes * supply)
        for pattern, supply in supplies.items()
        for source in pattern
    ]
    edges = [
        *allocation_edges,
        *(Edge(source, sink, quota) for source, quota in quotas.items()),
    ]
    for pattern, supply in supplies.items():
        tier_bounds = (
            supply * step // COST_STEPS for step in range(max_passes * COST_STEPS + 1)
        )
        edges += (
            Edge(super_source, pattern, high - low, cost)
            for cost, (low, high) in enumerate(pairwise(tier_bounds))
        )
    return {
        (edge.tail, edge.head): flow
        for edge, flow in zip(
            allocation_edges, solve_min_cost_flow(edges, super_source, sink)
        )
    }


def _parse_pattern_sources() -> Column:
    return F.from_json("pattern", "array<string>")


def _with_weight(sources: DataFrame, weights: Weights) -> DataFrame:
    """Materialize the sources with a ``weight`` column, clamping negative weights to 0."""
    is_mapping = isinstance(weights, Mapping)
    values = [
        max(float(weight), 0.0)
        for weight in (weights.values() if is_mapping else weights or [0])
    ]
    if is_mapping:
        weight_table = pa.table(
            {
                "source": pa.array(list(weights), pa.string()),
                "weight": pa.array(values, pa.float64()),
            }
        )
        return materialize(
            lookup_join(
                sources, sources.sparkSession.createDataFrame(weight_table), ["source"]
            ).fillna(0, "weight")
        )
    ranked = with_rank(sources, [F.asc_nulls_last("source")], "rank")
    return ranked.withColumn(
        "weight",
        collection_literal(values, "array<double>")[(F.col("rank") - 1) % len(values)],
    )


def _with_network(pattern_sources: DataFrame, overlapping: bool) -> DataFrame:
    """Add a ``network`` id to each (pattern, source) row. Sources whose hashes collide are just solved together."""
    hashed = pattern_sources.withColumn("network", F.xxhash64("source"))
    if not overlapping:
        return hashed
    edges = pattern_sources.select(
        F.xxhash64("source").alias("a"),
        F.xxhash64(_parse_pattern_sources()[0]).alias("b"),
    )
    joined = skew_aware_lookup_join(
        hashed,
        connected_components(edges).toDF("network", "whole"),
        ["network"],
        costly=True,
    )
    merged = materialize(
        joined.withColumn("network", F.coalesce("whole", "network")).drop("whole")
    )
    if (
        not merged.groupBy("network")
        .count()
        .where(F.col("count") > MAX_NETWORK)
        .isEmpty()
    ):
        raise ValueError(
            f"Some sources overlap in more than {MAX_NETWORK} ways; use coarser sources"
        )
    return merged


def _plan_segments(network: pa.Table, max_passes: int) -> pa.Table:
    """Return each ``pattern`` in a network with its start offset (``origin``), ``supply`` and per-source segments."""
    rows = network.sort_by(
        [("pattern", "ascending"), ("source", "ascending")]
    ).to_pylist()
    rows_by_pattern = defaultdict(list)
    for row in rows:
        rows_by_pattern[row["pattern"]].append(row)
    patterns = {
        tuple(row["source"] for row in group): group
        for group in rows_by_pattern.values()
    }
    supplies = {pattern: group[0]["supply"] for pattern, group in patterns.items()}
    flows = allocate_supplies(
        supplies, {row["source"]: round(row["target"]) for row in rows}, max_passes
    )

    plan = []
    for pattern, group in patterns.items():
        segments, end = [], 0
        for row in group:
            start = end
            end = end + flows[pattern, row["source"]]
            segments.append(
                (row["source"], row["source_size"], row["target"], start, end)
            )
        plan.append({**group[0], "stretches": segments})
    return pa.Table.from_pylist(plan, _PLAN_SCHEMA)


def _count_segment_copies(stretch: Column) -> Column:
    """Count a document's copies for one source: one per pass in which its midpoint falls in the source's segment."""

    def count_passes_before(offset: Column) -> Column:
        doubled_midpoint = 2 * (F.col("upto") - F.col("origin")) - F.col("size")
        doubled_supply = 2 * F.col("supply")
        return F.call_function(
            "div", 2 * offset - doubled_midpoint + doubled_supply - 1, doubled_supply
        )

    copies = F.when(
        F.col("size") > 0,
        count_passes_before(stretch["end"]) - count_passes_before(stretch["start"]),
    ).otherwise(0)
    return stretch.dropFields("start", "end").withField("copies", copies)
