"""Binary files that tasks write and read themselves, on any store that Arrow can open."""

from __future__ import annotations

import io
import posixpath
import re
import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import TaskContext


def task_file_name(suffix: str) -> str:
    """A name that every attempt at the running task shares, and that sorts in task order."""
    return f"part-{TaskContext.get().partitionId():07d}{suffix}"


@contextmanager
def create_file(uri: str) -> Iterator[BinaryIO]:
    """Write under a hidden name and rename at the end.

    A task that is lost therefore leaves nothing visible, and one that runs twice leaves one file.
    """
    store, path = _resolve_filesystem(uri)
    pending = posixpath.join(posixpath.dirname(path), f"_pending-{uuid.uuid4().hex}")
    with store.open_output_stream(
        pending, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    store.move(pending, path)


def open_file(uri: str) -> BinaryIO:
    """Read a file as a stream, decompressed if its name ends in ``.gz``."""
    store, path = _resolve_filesystem(uri)
    return io.BufferedReader(store.open_input_stream(path), 1 << 20)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe=string.punctuation)
    )
