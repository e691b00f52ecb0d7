"""Binary files on shared storage, written and read by tasks.

Every attempt of a task writes a file of its own name, and only the files that successful
tasks report are read, so retries and lost executors leave no half or double content.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyarrow import fs


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI such as ``file:``, ``hdfs:`` or ``s3:``, or of a
    plain absolute path."""
    if uri.startswith("file:/") and not uri.startswith("file:///"):
        uri = "file:///" + uri[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(uri)


@contextmanager
def new_file(folder: str, ending: str):
    """A new file in ``folder``: its URI and the open stream."""
    system, path = resolve(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{ending}"
    with system.open_output_stream(f"{path}/{name}", compression=None) as stream:
        yield f"{folder.rstrip('/')}/{name}", stream


def open_file(uri: str):
    """The file for reading, with ``seek``."""
    system, path = resolve(uri)
    return system.open_input_file(path)
