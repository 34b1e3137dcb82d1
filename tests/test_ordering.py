"""Compare sort-based operators with window functions on skewed data.

One group and one value each account for a third of the rows.
"""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from meritatlas.operators import ordering
from meritatlas.steps import schools
from tests.support import assert_same_rows


@pytest.fixture
def rows(cluster, monkeypatch):
    monkeypatch.setattr(ordering, "STRETCH_ROWS", 70)
    return cluster.range(3_000).selectExpr(
        "id",
        "if(id % 3 = 0, 0, nullif(pmod(hash(id), 40), 1)) AS town",
        "if(id % 3 = 1, 50d, pmod(hash(id, 1), 997) / 10) AS merit",
    )


def test_rank(rows):
    expected = rows.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("merit"), "id"))
    )
    actual = ordering.with_rank(
        rows, [F.desc("merit"), "id"], "rank", F.count("*").alias("total")
    )
    assert_same_rows(actual, expected.withColumn("total", F.lit(3_000)))
    assert (
        actual.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] < 600
    )


def test_group_rank(rows):
    window = Window.partitionBy("town")
    expected = rows.withColumns(
        {
            "rank": F.row_number().over(window.orderBy("merit", "id")),
            "total": F.count("*").over(window),
        }
    )
    actual = ordering.with_group_rank(
        rows, ["town"], ["merit", "id"], "rank", F.count("*").alias("total")
    )
    assert_same_rows(actual, expected)


def test_running_total(rows):
    window = Window.partitionBy("town")
    expected = rows.withColumns(
        {
            "so_far": F.sum("merit").over(window.orderBy("id")),
            "all": F.sum("merit").over(window),
        }
    )
    assert_same_rows(
        ordering.with_running_total(
            rows, ["town"], "id", F.col("merit"), "so_far", "all"
        ),
        expected,
    )


def test_medians(rows):
    actual = ordering.exact_medians(
        rows.groupBy("town", "merit").count(), ["town"], "merit", "count", "median"
    )
    assert_same_rows(
        actual, rows.groupBy("town").agg(F.median("merit").alias("median"))
    )


@pytest.mark.parametrize("stretch_rows", [70, ordering.STRETCH_ROWS])
def test_value_history_merges_runs_across_partitions(
    cluster, monkeypatch, stretch_rows
):
    monkeypatch.setattr(ordering, "STRETCH_ROWS", stretch_rows)
    events = cluster.range(1_000).selectExpr(
        "id", "'hot' AS key", "id BETWEEN 400 AND 402 AS value", "id div 10 AS time"
    )
    assert sorted(
        ordering.build_value_history(events, "key", "value", "time", "id").collect()
    ) == [
        ("hot", 1, False, 0, 40, 400),
        ("hot", 2, True, 40, 40, 3),
        ("hot", 3, False, 40, None, 597),
    ]


def test_value_history_matches_with_and_without_hot_key_handling(rows, monkeypatch):
    events = rows.selectExpr(
        "id", "town", "nullif(pmod(hash(id, 2), 3), 0) AS value", "id div 100 AS time"
    )
    with_hot_keys = ordering.build_value_history(events, "town", "value", "time", "id")
    monkeypatch.setattr(ordering, "STRETCH_ROWS", 3_000)
    assert_same_rows(
        with_hot_keys,
        ordering.build_value_history(events, "town", "value", "time", "id"),
    )


def test_large_top_n_ranking_fallback_returns_same_rows(rows, monkeypatch):
    schools_df = rows.selectExpr(
        "id AS row_id", "string(id % 7) AS school_id", "merit AS merit_value"
    )
    expected = schools.get_top_schools(schools_df, 1_200)
    monkeypatch.setattr(schools, "MERGED_LIST_LIMIT", 10)
    assert_same_rows(schools.get_top_schools(schools_df, 1_200), expected)
