"""All jobs in the library, keyed by name."""

from __future__ import annotations

from gapledger.cli import discover_jobs
from gapledger.definitions import has_definition

JOBS = discover_jobs()
DEFINED_JOBS = sorted(filter(has_definition, JOBS))
