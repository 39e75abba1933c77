"""Tests for versioned tables and the shared scratch space."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from gapledger.functions.figures import sum_columns
from gapledger.storage.stored_table import Load, VersionedTable
from gapledger.storage.workspace import (
    resolve_output_folder,
    get_shared_folder,
    stored,
    written,
)
from tests.support.faults import stopping_before
from tests.support.tables import collect_rows


@pytest.fixture
def table(folder) -> VersionedTable:
    return VersionedTable(folder, "key INT, amount BIGINT", partition="key DIV 10")


def _merge_amounts(table: VersionedTable, load: Load, amounts: dict[int, int]) -> None:
    changes_df = table.folder.spark.createDataFrame(list(amounts.items()), table.schema)
    table.merge(
        changes_df,
        lambda df: df.groupBy("key").agg(*sum_columns(["amount"])),
        load,
        logs={"seen": changes_df},
    )


def test_load_is_idempotent_and_rewrites_only_affected_partitions(table):
    assert collect_rows(table.read()) == []
    _merge_amounts(table, Load("stream", 0), {1: 5, 11: 7})
    initial_files = set(table.read().inputFiles())
    for batch_id in (1, 1, 0):
        _merge_amounts(table, Load("stream", batch_id), {11: 1, 21: 2})
    assert dict(collect_rows(table.read())) == {1: 5, 11: 8, 21: 2}
    assert len(initial_files & set(table.read().inputFiles())) == 1
    assert [Path(folder).name for folder in table.unused_folders()] == ["part=1"]


def test_interrupted_load_leaves_table_unchanged(table):
    _merge_amounts(table, Load("january"), {1: 5})
    with stopping_before("versions/2"):
        _merge_amounts(table, Load("february"), {1: 1})
    assert (
        collect_rows(table.read())
        == collect_rows(table.log("seen", table.schema))
        == [(1, 5)]
    )
    _merge_amounts(table, Load("february"), {1: 1})
    assert collect_rows(table.read()) == [(1, 6)]
    assert table.log("seen", table.schema).count() == 2


def test_rewrite_cannot_overwrite_unread_partition(spark, table):
    _merge_amounts(table, Load("january"), {1: 5, 11: 7})
    in_scope_df, out_of_scope_df = (
        spark.createDataFrame([(key, 1)], table.schema) for key in (2, 12)
    )
    with pytest.raises(ValueError, match="partition"):
        table.rewrite(
            lambda existing_df: existing_df.union(out_of_scope_df), touching=in_scope_df
        )
    assert dict(collect_rows(table.read())) == {1: 5, 11: 7}


def test_publish_advances_last_number_and_never_overwrites(folder):
    for number in range(1, 11):
        assert folder.last_number() == number - 1
        folder.publish(
            str(number), lambda staging_path: staging_path.write_text("first")
        )
    with pytest.raises(FileExistsError):
        folder.publish("3", lambda staging_path: staging_path.write_text("second"))
    assert (folder / "3").read_text() == "first"


def _mock_session(master: str, conf: dict[str, str]) -> Mock:
    return Mock(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_scratch_space_uses_configured_checkpoint_dir():
    session = _mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch"})
    assert resolve_output_folder(session, None).path.startswith("hdfs:///scratch/")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_checkpoint_dir_is_required_outside_local_mode():
    assert get_shared_folder(_mock_session("local[2]", {})).path.startswith("file:")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(_mock_session("yarn", {}))


def test_scratch_tables_and_outputs_use_separate_folders(spark):
    (scratch_file, *_), (output_file, *_) = (
        materialize(spark.range(1)).inputFiles() for materialize in (stored, written)
    )
    assert (
        "/gapledger-scratch/" in scratch_file and "/gapledger-outputs/" in output_file
    )


def test_logs_are_compacted_as_they_grow(table, monkeypatch):
    monkeypatch.setattr("gapledger.storage.stored_table._LOG_FAN_IN", 2)
    for batch_id in range(5):
        _merge_amounts(table, Load("stream", batch_id), {batch_id: 1})
    log_df = table.log("seen", table.schema)
    assert sorted(collect_rows(log_df)) == [(batch_id, 1) for batch_id in range(5)]
    assert len({Path(file).parent for file in log_df.inputFiles()}) == 2
    assert [Path(folder).name for folder in table.unused_folders()].count("seen") == 3
