"""Commit protocol and input split discovery for archive directories.

Each write gets its own subdirectory, where tasks create files under their final names. A write is
committed once it has a manifest and a success marker, which makes it atomic without any renames.
The manifest lists the files of successful task attempts, with record offsets to split them at.
Archives outside these subdirectories are always visible to readers.
"""

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from itertools import pairwise
from posixpath import basename, dirname
from typing import NamedTuple

from pyarrow import fs

SUFFIXES = (".warc", ".warc.gz")

_WRITE_DIR_PATTERN = re.compile(r"write-([0-9]{8})-[0-9a-f]{32}")
_MANIFEST, _MARKER = "_manifest.json", "_SUCCESS"


class ArchiveSplit(NamedTuple):
    """A byte range of an archive, aligned to record boundaries."""

    path: str
    start: int
    stop: int


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to its file system and path."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def new_write_uri(uri: str) -> str:
    """Return the URI of an unused subdirectory that sorts after those of all earlier writes."""
    file_system, directory = resolve_uri(uri)
    entries = file_system.get_file_info(
        fs.FileSelector(directory, allow_not_found=True)
    )
    existing_writes = filter(
        None, (_WRITE_DIR_PATTERN.fullmatch(entry.base_name) for entry in entries)
    )
    sequence_number = max((int(match[1]) for match in existing_writes), default=0) + 1
    return f"{uri}/write-{sequence_number:08d}-{uuid.uuid4().hex}"


def commit_write(
    uri: str, offsets: Mapping[str, Sequence[int]], *, replaces: bool
) -> None:
    """Commit the files listed in `offsets`, superseding all earlier writes if `replaces` is true."""
    file_system, write_dir = resolve_uri(uri)
    file_system.create_dir(write_dir)
    with file_system.open_output_stream(f"{write_dir}/{_MANIFEST}") as file:
        file.write(json.dumps({"replaces": replaces, "offsets": offsets}).encode())
    file_system.open_output_stream(f"{write_dir}/{_MARKER}").close()


def list_archive_splits(uri: str) -> list[ArchiveSplit]:
    """List the splits of visible archives at or under `uri`. One without known offsets is one split."""
    file_system, path = resolve_uri(uri)

    def read_manifest(directory: str) -> dict:
        with file_system.open_input_stream(f"{directory}/{_MANIFEST}") as file:
            return json.loads(file.read())

    if (path_info := file_system.get_file_info(path)).is_file:
        in_committed_write = _is_in_write_dir(path) and _has_commit_marker(
            file_system, dirname(path)
        )
        known_offsets = (
            read_manifest(dirname(path))["offsets"] if in_committed_write else {}
        )
        return _spans(
            {path: known_offsets.get(path_info.base_name, [0, path_info.size])}
        )

    entries = file_system.get_file_info(fs.FileSelector(path, recursive=True))
    archives = (
        file for file in entries if file.is_file and file.path.endswith(SUFFIXES)
    )
    offsets = {
        file.path: [0, file.size]
        for file in archives
        if not _is_in_write_dir(file.path)
    }
    markers = [
        file.path
        for file in entries
        if file.base_name == _MARKER and _is_in_write_dir(file.path)
    ]
    overwritten_dirs = set()
    for write_dir in sorted(map(dirname, markers), reverse=True):
        if dirname(write_dir) not in overwritten_dirs:
            manifest = read_manifest(write_dir)
            offsets |= {
                f"{write_dir}/{name}": file_offsets
                for name, file_offsets in manifest["offsets"].items()
            }
            if manifest["replaces"]:
                overwritten_dirs.add(dirname(write_dir))
    return _spans(offsets)


def _is_in_write_dir(path: str) -> bool:
    return bool(_WRITE_DIR_PATTERN.fullmatch(basename(dirname(path))))


def _has_commit_marker(file_system: fs.FileSystem, directory: str) -> bool:
    return file_system.get_file_info(f"{directory}/{_MARKER}").is_file


def _spans(offsets: Mapping[str, Sequence[int]]) -> list[ArchiveSplit]:
    return [
        ArchiveSplit(path, *bounds)
        for path in sorted(offsets)
        for bounds in pairwise(offsets[path])
    ]
