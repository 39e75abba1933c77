"""Tests for the operators that distribute large and skewed data, and for the core physical plan."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gapledger import BUYER, SERVER, STUDIO, Alignment, Hierarchy, Inputs, Reports
from gapledger.operators.components import connected_components
from gapledger.operators.mapping_audit import miscounted_creatives
from gapledger.operators.ordering import (
    RANGE_ID_COLUMN,
    RangePartitionedWindow,
    with_global_row_number,
)
from gapledger.operators.skew import HotKeys, salted_join, fits_broadcast
from gapledger.plans.gaps.jobs import breach_streaks, group_daily_gaps
from gapledger.sources.tables import read_feed, read_mapping
from gapledger.spec import ID_COLUMNS
from gapledger.storage.workspace import stored
from tests.support.tables import assert_same_rows, collect_rows

# The JVM does not JIT-compile methods larger than this many bytes, so they run many times slower.
_JIT_METHOD_LIMIT = 8000


@pytest.fixture
def skewed(spread_spark):
    """Return a skewed DataFrame in which two thirds of the rows have key 0."""
    columns = [
        "if(id % 3 = 0, id % 40, 0) AS key",
        "id * 7 % 601 AS place",
        "id % 5 AS size",
    ]
    return spread_spark.range(600).selectExpr(*columns)


def _capture_plan(df, capsys, mode: str = "formatted") -> str:
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spread_spark, skewed, how):
    small_df = spread_spark.range(30).selectExpr("id % 15 AS key", "id AS day")
    assert_same_rows(
        collect_rows(salted_join(skewed, small_df, ["key"], how)),
        collect_rows(skewed.join(small_df, "key", how)),
    )


def test_salting_distributes_hot_key_across_partitions(spread_spark, skewed):
    assert max(HotKeys.find(skewed, ["key"]).lanes.values()) > 100
    joined_df = salted_join(
        skewed, spread_spark.range(40).withColumnRenamed("id", "key"), ["key"]
    )
    assert (
        max(
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 200
    )


def test_hot_key_detection_uses_full_composite_key(skewed):
    assert not HotKeys.find(skewed, ["place", "key"]).lanes


def test_fits_broadcast_compares_measured_size_to_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1KB")
    assert fits_broadcast(session.range(10).selectExpr("repeat('x', 10) AS name"))
    assert not fits_broadcast(session.range(10).selectExpr("repeat('x', 200) AS name"))


def test_range_partitioned_window_matches_native_window(skewed):
    range_window = RangePartitionedWindow.of(skewed, ["key"], "place").where(
        F.expr("place NOT BETWEEN 100 AND 400")
    )
    range_window = (
        range_window.with_sum_before("before", "size")
        .with_previous("previous", "size")
        .with_next("next", "size")
    )
    window = Window.partitionBy("key").orderBy("place")
    expected_df = skewed.where("place NOT BETWEEN 100 AND 400").select(
        "*",
        F.sum("size").over(window) - F.col("size"),
        F.lag("size").over(window),
        F.lead("size").over(window),
    )
    assert_same_rows(
        collect_rows(range_window.rows.drop(RANGE_ID_COLUMN)), collect_rows(expected_df)
    )


def test_global_row_number_is_consecutive_across_partitions(skewed):
    rows = collect_rows(with_global_row_number(skewed, ["key", "place"], "position"))
    assert rows == [
        (*row, position) for position, row in enumerate(sorted(collect_rows(skewed)), 1)
    ]


def test_connected_components_merges_long_chain_across_partitions(spread_spark):
    chain = random.Random(5).sample(range(1000), 1000)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [(2001, 2000)]
    roots_df = connected_components(
        spread_spark.createDataFrame(edges, "node BIGINT, parent BIGINT").repartition(5)
    )
    assert dict(collect_rows(roots_df)) == dict.fromkeys(range(1, 1000), 0) | {
        2001: 2000
    }


def test_core_plan_uses_only_native_distributed_operators(
    spread_spark, awkward, capsys
):
    plan = _capture_plan(group_daily_gaps(spread_spark, awkward), capsys)
    assert not re.findall(
        "Python|Cartesian|NestedLoop|SinglePartition|BroadcastExchange", plan
    )


def test_job_prunes_unused_columns(spark, awkward, capsys):
    read_schemas = " ".join(
        re.findall(
            "ReadSchema: .*", _capture_plan(breach_streaks(spark, awkward), capsys)
        )
    )
    assert "buyer_requested" in read_schemas
    assert not re.findall("remark|received_at|clicks|studio_loaded", read_schemas)


def test_codegen_methods_stay_below_jit_limit(spark, awkward, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        _capture_plan(group_daily_gaps(session, awkward), capsys, "codegen"),
    )
    assert sizes and max(map(int, sizes)) < _JIT_METHOD_LIMIT


def _hierarchy(
    session, n_rows: int, creative_expr: str, studio_expr: str, server_expr: str
) -> Hierarchy:
    id_exprs = (
        f"string({expr}) AS {name}"
        for name, expr in zip(ID_COLUMNS, (creative_expr, studio_expr, server_expr))
    )
    return Hierarchy.of(session.range(n_rows).selectExpr("id AS row_ord", *id_exprs))


@pytest.mark.parametrize("studio", ["NULL", "'s'"])
def test_hot_id_creatives_are_not_replicated_across_salt_buckets(
    spread_spark, capsys, studio
):
    hierarchy = (
        _hierarchy(spread_spark, 400, "id", studio, "'v'")
        .stored_for_routing()
        .stored_for_reports()
    )
    assert max(hierarchy.hot_ids.lanes.values()) == 100
    for joined_df in (
        hierarchy.with_slice_creative_ids(hierarchy.slices),
        hierarchy.members(),
    ):
        assert "_lane" not in _capture_plan(joined_df, capsys)
    assert hierarchy.members().count() == 400


def test_creative_lists_are_not_joined_to_daily_rows_before_shuffle(
    spread_spark, awkward, capsys
):
    alignment = Alignment.of_inputs(Inputs.read(spread_spark, awkward))
    plan = _capture_plan(
        Reports.of(alignment.hierarchy, stored(alignment.per_slice())).rows(), capsys
    )
    joins = re.findall(
        r"\(\d+\) \w*Join\n(?:.+\n)+\n\(\d+\) Project\n.*\nInput (.*)", plan
    )
    assert joins and not [
        join for join in joins if "creative_ids" in join and "report_date" in join
    ]
    assert "ShuffledHashJoin" not in plan and not re.search(
        r"Sort \(\d+\)", plan[: plan.index("Window")]
    )


def test_creative_lists_are_empty_without_buyer_feed(spark, awkward):
    assert Hierarchy.of(
        read_mapping(spark, awkward), (SERVER, STUDIO)
    ).creative_lists.isEmpty()


def test_shared_placements_avoid_cross_join_of_servers_and_creatives(spark, empty):
    # 30,000 creatives each map to two shared studio IDs and a unique one, so a Cartesian product would not finish.
    studio_expr = "if(id < 60000, 'shared' || (id DIV 30000), string(id))"
    hierarchy = _hierarchy(
        spark, 90_000, "id % 30000", studio_expr, "id % 30000 + 10000 * (id DIV 30000)"
    )
    miscounted_df = miscounted_creatives(hierarchy, read_feed(spark, empty, BUYER))
    counts = collect_rows(miscounted_df.groupBy("n_slices", "n_groups").count())
    assert sorted(counts) == [(60_001, 40_000, 20_000), (60_001, 40_001, 10_000)]
