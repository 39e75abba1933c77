"""Fault injection that simulates a process crash at a chosen point in a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from gapledger.storage.location import Location


@contextmanager
def stopping_before(path_end: str) -> Iterator[None]:
    """Inject a failure just before a move to a path ending in `path_end`, and assert that the enclosed job raises."""
    original_move_to = Location.move_to

    def move_or_fail(source: Location, target: Location) -> None:
        if target.path.endswith(path_end):
            raise ConnectionAbortedError("stopped on purpose")
        original_move_to(source, target)

    with patch.object(Location, "move_to", move_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
