"""The core reconciliation job and its variants."""
