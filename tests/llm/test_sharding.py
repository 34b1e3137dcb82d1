"""Test Hilbert curve properties, shard balance and file-level data skipping."""

import random
from collections import Counter
from itertools import groupby, pairwise, product

import pytest
from pyspark.sql import functions as F

from meritatlas.llm.sharding import (
    assign_shards,
    hilbert_index,
    build_manifest,
    write_shards,
)
from tests.conftest import configured
from tests.llm.plain import assert_sharded_in_curve_order
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    row_multiset,
    make_dataframe,
)
from tests.support import collect_rows


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 3), (2, 4), (3, 3), (4, 2), (6, 2)]
)
def test_hilbert_curve_visits_each_subcube_contiguously_in_unit_steps(
    spark, dimensions, bits
):
    columns = "abcdef"[:dimensions]
    grid_df = make_dataframe(
        spark,
        product(range(2**bits), repeat=dimensions),
        ", ".join(f"{name} int" for name in columns),
    )
    index_col = hilbert_index([F.col(name) for name in columns], bits)
    traversal = sorted(
        grid_df.repartition(2).select(index_col, F.array(*columns)).collect()
    )
    indices, points = zip(*traversal)
    assert list(indices) == list(range(len(traversal)))
    assert {sum(abs(a - b) for a, b in zip(*step)) for step in pairwise(points)} == {1}
    assert {
        len(list(run))
        for _, run in groupby(points, lambda point: [n // 2 for n in point])
    } == {2**dimensions}


def test_filter_on_either_skewed_column_skips_most_shards(cluster, tmp_path):
    rng = random.Random(0)
    rows = [
        (n, f"https://host.example/{rng.randrange(400):03d}", rng.paretovariate(0.5))
        for n in range(4_001)
    ]
    sharded_df = assign_shards(
        make_dataframe(cluster, rows, "doc_id bigint, url string, size double"),
        ["url", "size"],
        16,
    )
    assert_sharded_in_curve_order(collect_rows(sharded_df), 16)

    files = build_manifest(
        write_shards(sharded_df, str(tmp_path / "shards")), ["url", "size"]
    ).collect()
    for column, value in (("url", "https://host.example/150"), ("size", 1.3)):
        assert (
            len(
                {
                    file.shard
                    for file in files
                    if file.extent[column].min <= value <= file.extent[column].max
                }
            )
            <= 8
        )
    assert (
        sorted(
            cluster.read.parquet(str(tmp_path / "shards"))
            .select("doc_id", "url", "size")
            .collect()
        )
        == rows
    )


def test_shard_assignment_is_stable_under_load_balancing_repartitioning_and_filtering(
    cluster,
):
    docs = make_dataframe(
        cluster, [(n, n % 5) for n in range(500)], "doc_id bigint, size int"
    )
    expected = sorted(
        row for row in assign_shards(docs, ["size"], 3).collect() if row.doc_id % 7 == 0
    )
    with configured(cluster, {"spark.sql.shuffle.partitions": "3"}):
        balanced_df = assign_shards(
            docs.repartition(5), ["size"], 3, bulk=F.col("size") ** 3
        )
        assert sorted(balanced_df.filter("doc_id % 7 = 0").collect()) == expected
        partition_loads = [
            load
            for _, load in balanced_df.groupBy(F.spark_partition_id())
            .agg(F.sum(F.col("size") ** 3))
            .collect()
        ]
    assert len(partition_loads) == 3 and max(partition_loads) < 1.3 * min(
        partition_loads
    )


def test_distributes_duplicate_rows_across_all_shards(cluster):
    duplicates_df = make_dataframe(
        cluster, [(1, None)] * 100, "doc_id bigint, lang string"
    )
    assert_sharded_in_curve_order(
        collect_rows(assign_shards(duplicates_df, ["lang"], 7)), 7
    )


def test_handles_edge_case_rows_with_more_shards_than_rows(odd_docs):
    actual = collect_rows(assign_shards(odd_docs, ["source", "lang", "n_chars"], 40))
    assert row_multiset(actual, "doc_id", "text") == Counter(EDGE_CASE_ROWS)
    assert_sharded_in_curve_order(actual, 40)
    assert_columns_preserved(actual, "shard")
