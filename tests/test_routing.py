"""Tests that metrics are joined to their slices without a sort, even when the mapping is too large to broadcast."""

from __future__ import annotations

import pytest

from gapledger import Hierarchy
from tests.support.tables import assert_same_rows, collect_rows


@pytest.mark.parametrize("server", ["id", "0"])
def test_route_uses_hash_join_with_size_bounded_mapping_partitions(
    spread_spark, capsys, monkeypatch, server
):
    id_exprs = [
        "string(id) AS creative_id",
        "string(id DIV 2) AS studio_id",
        f"'v' || {server} AS server_id",
    ]
    hierarchy = Hierarchy.of(
        spread_spark.range(60).selectExpr("id AS row_ord", *id_exprs)
    )
    metrics_df = spread_spark.range(200).selectExpr(
        "string(id % 70) AS creative_id", "id AS amount"
    )
    hierarchy.route(hierarchy.mapping, metrics_df, "creative_id").explain()
    assert "Sort" not in capsys.readouterr().out

    monkeypatch.setattr(
        "gapledger.operators.skew._MAX_HASHED_BYTES", hierarchy.hot_ids.n_bytes // 9 + 1
    )
    joined_df = hierarchy.route(hierarchy.mapping, metrics_df, "creative_id")
    assert joined_df.rdd.getNumPartitions() == 9
    assert_same_rows(
        collect_rows(joined_df),
        collect_rows(hierarchy.mapping.join(metrics_df, "creative_id")),
    )
