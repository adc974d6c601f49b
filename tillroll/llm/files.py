"""Binary files in a shared folder, written and read by tasks.

A task writes under a name of its own and then moves the file to its final
name, so a task that is run again, or twice at once, leaves one whole file.
Folders may be local paths or URIs that pyarrow knows (file, hdfs, s3, gs).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs


@contextmanager
def new_file(folder: str, name: str) -> Iterator[NativeFile]:
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    own = f"{path}/.{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(own) as out:
        yield out
    system.move(own, f"{path}/{name}")


def open_file(folder: str, name: str) -> NativeFile:
    """A file that can be read from any place."""
    system, path = fs.FileSystem.from_uri(folder)
    return system.open_input_file(f"{path}/{name}")
