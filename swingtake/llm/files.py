"""Binary files in the shared work folder, written and read inside tasks."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of ``uri``; a plain path and ``file:/x`` are local."""
    local = re.sub(r"^file:/+", "/", uri)
    return (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str) -> str:
    """A name no other task attempt uses, so a repeated task never touches an earlier file."""
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def write_file(uri: str, parts) -> int:
    """Write byte strings one after another; returns the bytes written."""
    system, path = _open(uri)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    size = 0
    with system.open_output_stream(path, compression=None) as out:
        for part in parts:
            out.write(part)
            size += len(part)
    return size


def open_file(uri: str):
    """A seekable reader of ``uri``."""
    system, path = _open(uri)
    return system.open_input_file(path)
