"""Output storage: shared scratch space, timestamped runs and incrementally merged tables.

Files are never deleted or overwritten. Data is written to a new directory and committed with a single
rename, so the file system must support atomic renames, as streaming checkpoints also require.
"""
