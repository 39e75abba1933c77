"""Write small files directly from tasks to a folder mounted on every executor.

On such a mount, Spark's writers spawn a process per file to set permissions, and the driver then moves the files
into place sequentially. With one file per group or upload, that overhead exceeds the cost of generating the content.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable


def write_file_atomically(path: str, chunks: Iterable[bytes | memoryview]) -> None:
    """Write a file atomically so that task retries are safe. `path` should be in an output's staging folder."""
    folder = os.path.dirname(path)
    os.makedirs(folder, exist_ok=True)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    with open(temp_path, "xb") as file:
        file.writelines(chunks)
    os.replace(temp_path, path)
