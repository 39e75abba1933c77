"""Tests for shuffles and file splittability when loading a daily table."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gapledger.maintained.daily_feeds import FeedDaily
from gapledger.sources.loads import land, split_into_monthly_loads
from gapledger.sources.tables import read_feed
from gapledger.spec import BUYER
from tests.support.plans import written_plans
from tests.support.tables import collect_rows, write_tables


def test_monthly_merge_avoids_collect_list_and_extra_shuffle(spark, tmp_path, folder):
    cells = ("2026-01-05", "c", "2", "0", "0", "0", "0", None)
    rows = [
        (row_ord, *cells, datetime(2026, month, 9))
        for row_ord, month in enumerate((1, 2, 2, 3))
    ]
    raw_df = read_feed(spark, write_tables(tmp_path / "input", buyer_feed=rows), BUYER)
    table = FeedDaily(folder, BUYER)
    table.add_load(raw_df.where("row_ord < 2"))
    loads = split_into_monthly_loads(table.new_rows(raw_df), "received_at")
    with written_plans("/rows") as plans:
        for load_df in loads.values():
            table.add_load(load_df)
    assert list(loads) == ["2026-02", "2026-03"]
    assert len(plans) == 2 and not [
        plan for plan in plans if "ObjectHashAggregate" in plan or "REBALANCE" in plan
    ]
    actual = collect_rows(
        table.read(), "n_rows", "buyer_requested", "n_loads", "last_received_at"
    )
    assert actual == [(4, 8, 3, datetime(2026, 3, 9))]


def test_landed_file_is_splittable_by_row_group(spark, folder):
    land(spark.range(600_000, numPartitions=1), F.lit(1), folder)
    [file] = Path(folder.path).glob("*/*.parquet")
    assert pq.ParquetFile(file).num_row_groups > 1
