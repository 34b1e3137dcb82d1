"""Tests for physical plan properties that determine how jobs scale on large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from meritatlas.operators.graphs import resolve_chains
from meritatlas.operators.keyed import (
    skew_aware_lookup_join,
    get_first_n_per_key,
    build_hot_key_predicate,
    get_latest_per_key,
    lookup_join,
    probe_table,
)
from meritatlas.plans import geocoding, map_runs, maps, pages, yearly
from meritatlas.sources.workspace import Workspace
from meritatlas.steps.pages import get_latest_pages
from meritatlas.steps.schools import get_top_schools, get_valid_schools
from tests.conftest import configured
from tests.support import (
    assert_same_rows,
    logged_events,
    losing_shuffles,
    count_rows_read,
    get_task_metrics,
)


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df):
        with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def skewed(cluster):
    return cluster.range(0, 90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_lookup_join_splits_skewed_partition_against_aggregated_table(
    cluster, skewed, plan_of, how
):
    lookup_df = cluster.range(1_000).groupBy((F.col("id") % 500).alias("key")).count()
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with configured(cluster, small_partition_conf):
        joined_df = (
            lookup_join(skewed, lookup_df, ["key"], how)
            .groupBy("key")
            .agg(F.max(F.struct("*")))
        )
        joined_df.collect()
        assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("how", ["left", "inner", "left_anti", "left_semi"])
def test_skew_aware_join_does_not_shuffle_hot_key_rows_even_if_identical(cluster, how):
    df = cluster.range(0, 9_000, numPartitions=8).selectExpr(
        "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN 7 END AS key"
    )
    lookup_df = cluster.range(0, 9_000, 2).selectExpr(
        "nullif(int(id), 0) AS key", "id AS value"
    )
    with logged_events(cluster, "TaskEnd") as tasks:
        actual = skew_aware_lookup_join(df, lookup_df, ["key"], how).toArrow()
    assert (
        max(get_task_metrics(tasks, "Shuffle Read Metrics", "Total Records Read"))
        < 1_500
    )
    assert_same_rows(actual, lookup_join(df, lookup_df, ["key"], how))


@pytest.mark.parametrize("missing", [[], [None, None, -1, -1]])
def test_probe_reads_misses_without_scanning_hits(cluster, missing):
    lookup_df = cluster.range(1_000).toDF("key")
    df = lookup_df.union(
        cluster.createDataFrame([(key,) for key in missing], "key bigint")
    )
    probe_result = probe_table(df, lookup_df, "key")
    with logged_events(cluster, "TaskEnd") as tasks:
        misses = [row.key for row in probe_result.misses.collect()]
    assert sorted(misses, key=bool) == missing
    assert count_rows_read(tasks) == probe_result.missed_rows == len(missing)
    assert probe_result.hits.count() == 1_000


def test_probe_without_hot_keys_scans_lookup_table_once(cluster):
    df = cluster.range(1_000, numPartitions=3).toDF("key")
    lookup_df = cluster.range(10_000).toDF("key")
    with logged_events(cluster, "TaskEnd") as tasks:
        probe_table(df, lookup_df, "key")
    # The input is scanned twice: once for the hot key sketch and once for the join.
    assert count_rows_read(tasks) == 2 * 1_000 + 10_000


@pytest.mark.parametrize("size", [0, 9_000])
def test_probe_distributes_hot_keys_and_matches_null_keys(cluster, size):
    df = cluster.range(0, size, numPartitions=8).selectExpr(
        "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN 7 END AS key"
    )
    lookup_df = cluster.range(0, 9_000, 2).selectExpr(
        "nullif(id, 0) AS key", "id AS value"
    )
    new_entries_df = cluster.range(7, 8).selectExpr("id AS key", "id AS value")
    with logged_events(cluster, "TaskEnd") as tasks:
        actual = probe_table(df, lookup_df, "key").completed(new_entries_df).toArrow()
    assert (
        max(get_task_metrics(tasks, "Shuffle Read Metrics", "Total Records Read"))
        < 1_500
    )
    assert_same_rows(actual, lookup_join(df, lookup_df.union(new_entries_df), ["key"]))


@pytest.mark.parametrize("is_hot", ["id % 15 = 0", "id < 6000", "id >= 84000"])
def test_strict_sketch_detects_borderline_hot_key_without_false_positives(
    cluster, is_hot
):
    df = cluster.range(0, 90_000, numPartitions=8).selectExpr(
        f"if({is_hot}, -1, id) AS key"
    )
    assert df.filter(build_hot_key_predicate(df, ["key"], strict=True)).groupBy(
        "key"
    ).count().collect() == [(-1, 6_000)]


def test_resolve_chains_distributes_converging_chains_across_tasks(cluster):
    edges_df = cluster.range(1, 9_001, numPartitions=8).selectExpr(
        "id AS node", "least(id - 1, 1) AS target"
    )
    with logged_events(cluster, "TaskEnd") as tasks:
        chains = resolve_chains(edges_df).collect()
    assert (
        max(get_task_metrics(tasks, "Shuffle Read Metrics", "Total Records Read"))
        < 3_000
    )
    assert sorted(chains) == [(node, 0, min(node, 2), True) for node in range(1, 9_001)]


def test_full_extraction_result_is_unchanged_by_shuffle_file_loss(spark, small_dir):
    with losing_shuffles(spark):
        actual = map_runs.full_extraction_run(spark, small_dir).toArrow()
    assert_same_rows(actual, map_runs.full_extraction_run(spark, small_dir))


def test_per_key_selection_runs_partial_step_before_shuffle(skewed, plan_of):
    assert "partial_max_by" in plan_of(get_latest_per_key(skewed, ["key"], ["id"]))
    assert re.search(
        r"WindowGroupLimit .*Partial",
        plan_of(get_first_n_per_key(skewed, ["key"], ["id"], 3)),
    )


def test_get_top_schools_avoids_full_sort(spark, small_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        get_top_schools(get_valid_schools(Workspace(spark, small_dir).results()), 100)
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir, plan_of):
    pages_plan = plan_of(
        get_latest_pages(Workspace(spark, small_dir).table("school_pages")).select(
            "school_id"
        )
    )
    assert (
        "ReadSchema: struct<url:string,status:int>" in pages_plan
        and "EqualTo(status,200)" in pages_plan
    )
    assert "EqualTo(provider,backup)" in plan_of(
        geocoding.geocode_cascade_backup(spark, small_dir)
    )
    assert "school_name" not in plan_of(maps.map_summary(spark, small_dir))


@pytest.mark.parametrize("job", [pages.page_text, pages.extract_page_addresses])
def test_html_to_text_runs_once_per_page_in_jvm(spark, small_dir, plan_of, job):
    plan = plan_of(job(spark, small_dir))
    assert (
        plan.count("(script|style)") == 1
        and "Python" not in plan
        and "from_json" not in plan
    )


def test_statistics_audit_does_not_collect_file_into_single_task(
    spark, small_dir, plan_of
):
    assert not re.search(
        "Window|collect_list|SinglePartition",
        plan_of(yearly.statistics_file_audit(spark, small_dir)),
    )
