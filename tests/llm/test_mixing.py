"""Test source targets against hand-computed values, min-cost flow against brute force, and sampling against its bounds."""

import random
from collections import Counter
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from meritatlas.llm import mixing
from meritatlas.llm.flow import Edge, solve_min_cost_flow
from meritatlas.llm.mixing import (
    plan_mix,
    allocate_supplies,
    compute_source_targets,
    apply_mix_plan,
)
from meritatlas.llm.texts import word_count
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    row_multiset,
    make_dataframe,
    split_words,
)
from tests.support import collect_rows


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes_df = make_dataframe(
        spark,
        {None: 1_000, "b": 100, "a": 10, "Z": 200}.items(),
        "source string, source_size bigint",
    )

    def compute_targets(weights):
        return dict(
            compute_source_targets(sizes_df, weights, Fraction(1_020), 2)
            .drop("source_size")
            .collect()
        )

    assert compute_targets((5, 2, 1)) == {"Z": 400, "a": 20, "b": 100, None: 500}
    assert compute_targets({"a": 1, "b": 0}) == {"Z": 0, "a": 20, "b": 0, None: 0}
    assert compute_targets({None: 1, "a": 1, "b": -1}) == {
        "Z": 0,
        "a": 20,
        "b": 0,
        None: 1_000,
    }


def test_min_cost_max_flow_matches_brute_force():
    def score_flow(edges, flows):
        balance = Counter()
        for edge, flow in zip(edges, flows):
            balance.update({edge.head: flow, edge.tail: -flow})
        cost = sum(edge.cost * flow for edge, flow in zip(edges, flows))
        return (balance[3], -cost) if balance[1] == balance[2] == 0 else (-1, 0)

    rng = random.Random(0)
    for _ in range(150):
        edges = [
            Edge(*rng.sample(range(4), 2), rng.randint(0, 2), rng.randrange(5))
            for _ in range(7)
        ]
        best_score = max(
            score_flow(edges, flows)
            for flows in product(*(range(edge.capacity + 1) for edge in edges))
        )
        assert score_flow(edges, solve_min_cost_flow(edges, 0, 3)) == best_score


def test_allocates_shared_documents_to_avoid_oversampling():
    flows = allocate_supplies(
        {("a",): 400, ("a", "b"): 400, ("b",): 400}, {"a": 400, "b": 800}, 2
    )
    assert flows == {
        (("a",), "a"): 400,
        (("a", "b"), "a"): 0,
        (("a", "b"), "b"): 400,
        (("b",), "b"): 400,
    }


def test_overlapping_sources_meet_targets_regardless_of_partitioning(cluster):
    rng = random.Random(1)
    source_lists = [
        ["web"],
        ["web"],
        ["web", "news"],
        ["news", "web", "web"],
        ["news"],
        ["books"],
    ]
    rows = [(n, rng.randrange(30), rng.choice(source_lists)) for n in range(3_000)]
    docs = make_dataframe(
        cluster, rows, "doc_id bigint, words int, sources array<string>"
    )

    def build_plan(docs, seed=0):
        return plan_mix(
            docs,
            F.col("words"),
            F.col("sources"),
            {"web": 1, "news": 2, "books": 5},
            1.2,
            seed=seed,
        )

    plan_df = build_plan(docs)
    actual = collect_rows(plan_df)
    sampled_words = Counter()
    targets = {}
    for row in actual:
        assert row["copies"] == sum(share["copies"] for share in row["shares"]) <= 2
        for share in row["shares"]:
            sampled_words[share["source"]] += share["copies"] * row["words"]
            targets[share["source"]] = share["target"]
    assert (
        sampled_words["books"]
        == targets["books"]
        == 2 * sum(size for _, size, sources in rows if "books" in sources)
    )
    assert all(
        abs(sampled_words[source] - target) <= 2 * 30
        for source, target in targets.items()
    )
    assert row_multiset(collect_rows(apply_mix_plan(plan_df)), "doc_id") == +Counter(
        {(row["doc_id"],): row["copies"] for row in actual}
    )

    repartitioned, reseeded = (
        row_multiset(collect_rows(df), "doc_id", "copies")
        for df in (build_plan(docs.repartition(3)), build_plan(docs, 1))
    )
    assert repartitioned == row_multiset(actual, "doc_id", "copies") != reseeded


def test_network_size_limit_applies_per_group_of_overlapping_sources(
    cluster, monkeypatch
):
    monkeypatch.setattr(mixing, "MAX_NETWORK", 4)
    docs = cluster.range(3_000).selectExpr(
        "id AS doc_id", "id DIV 3 * 2 AS left", "left + 1 AS right"
    )
    paired_sources = F.expr(
        "array(array(left), array(left, right), array(right))[doc_id % 3]"
    )
    plan_df = plan_mix(
        docs,
        F.lit(10),
        paired_sources,
        {str(n): 1 + n % 2 for n in range(2_000)},
        budget=1,
    )
    source_counts_df = (
        plan_df.select(F.inline("shares")).groupBy("source").sum("copies")
    )
    assert dict(source_counts_df.collect()) == {str(n): 1 + n % 2 for n in range(2_000)}
    assert plan_df.filter("copies = 1").count() == 3_000

    with pytest.raises(ValueError, match="overlap"):
        plan_mix(docs, F.lit(10), F.expr("array(left, left + 2)"), [1])


def test_plan_mix_handles_edge_case_rows(odd_docs):
    sources = F.when(F.col("source") == "a", F.array("source")).when(
        F.col("source") == "b", F.array()
    )
    actual = collect_rows(
        plan_mix(odd_docs, word_count(F.col("text")), sources, [1], budget=2)
    )
    assert row_multiset(actual, "doc_id", "text", "copies") == Counter(
        (*row, 2 if split_words(row[1]) else 0) for row in EDGE_CASE_ROWS
    )
    assert {share["source"] for row in actual for share in row["shares"]} == {"a", None}
    assert_columns_preserved(actual)
