"""End-to-end reconciliation pipelines, from reading inputs to publishing a run."""
