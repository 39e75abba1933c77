"""Reconcile ad delivery metrics reported by a media buyer, a creative studio and an ad server."""

import sys

from pyspark import cloudpickle

from gapledger.operators.alignment import Alignment
from gapledger.operators.hierarchy import Hierarchy
from gapledger.operators.report import Reports
from gapledger.publishing.reconciliation import (
    Delivery,
    compare_runs,
    list_outputs,
    read_group,
    reconcile,
)
from gapledger.publishing.workbooks import reconcile_workbooks
from gapledger.session import build_session
from gapledger.sources.tables import Days, InputError, Inputs
from gapledger.spec import BUYER, SERVER, STUDIO
from gapledger.storage.runs import Run, RunError, finished_runs

__all__ = [
    "BUYER",
    "SERVER",
    "STUDIO",
    "Alignment",
    "Days",
    "Delivery",
    "Hierarchy",
    "InputError",
    "Inputs",
    "Reports",
    "Run",
    "RunError",
    "build_session",
    "compare_runs",
    "finished_runs",
    "list_outputs",
    "read_group",
    "reconcile",
    "reconcile_workbooks",
]

# Pickle the few functions that run inside tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
