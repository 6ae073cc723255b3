"""Files that tasks write themselves into the shared folder, and how documents are ordered into them."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs


def open_new(folder: str, kind: str) -> tuple[str, pa.NativeFile]:
    """A new file with a name of its own in ``folder``.

    A task that is run again, after a lost executor or speculatively, so writes
    another file; only files named in a committed table count.
    """
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{kind}-{uuid.uuid4().hex}"
    return f"{folder.rstrip('/')}/{name}", store.open_output_stream(f"{path.rstrip('/')}/{name}", compression=None)


def open_file(uri: str) -> pa.NativeFile:
    """A written file, open for reading at any position."""
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)
