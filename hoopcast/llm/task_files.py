"""Read and write binary files in shared storage directly from Spark tasks.

Each task attempt writes to a unique file name and returns that name as a row. Only rows from successful attempts reach
Spark's output, so a lost executor or a speculative attempt leaves at most an orphaned file.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyarrow import fs


def write_new_file(
    folder_uri: str, stem: str, suffix: str, chunks: Iterable[bytes | memoryview]
) -> str:
    """Write the chunks to a uniquely named file in the folder and return its name."""
    file_system, folder = _resolve_filesystem(folder_uri)
    name = f"{stem}-{uuid.uuid4().hex[:12]}{suffix}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        f"{folder}/{name}", buffer_size=1 << 20
    ) as stream:
        for chunk in chunks:
            stream.write(chunk)
    return name


def read(folder_uri: str, name: str) -> bytes:
    file_system, folder = _resolve_filesystem(folder_uri)
    with file_system.open_input_file(f"{folder}/{name}") as stream:
        return stream.read()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
