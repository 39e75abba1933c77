"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from gapledger.cli import main
from tests.support.jobs import JOBS


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_keyword_parameters_are_exposed_as_options(awkward, folder):
    main(["mapping_edits_merge", awkward, folder.path, "--n-loads", "1"])
    assert (folder / "versions").names() == ["1", "2"]


def test_missing_input_exits_with_error_message_instead_of_traceback(
    tmp_path, folder, capsys
):
    with pytest.raises(SystemExit) as exc_info:
        main(["reconcile_report", str(tmp_path), folder.path])
    assert exc_info.value.code == 1
    assert "no table 'id_mapping'" in capsys.readouterr().err
