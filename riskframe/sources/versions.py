"""Versioned output directories for a single result.

Nothing is overwritten or deleted. Each write goes to a new directory (``v000001`` and so on) and becomes visible only
once its commit marker is written, so an interrupted job leaves all earlier versions intact.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import NamedTuple

from riskframe.sources.files import FileSystemClient

COMMIT_MARKER = "_COMPLETE"


class Version(NamedTuple):
    """The path of a committed version and the metadata stored in its commit marker."""

    path: str
    note: dict


class VersionedDirectory:
    """Manages the versions in ``folder``. Concurrent writers are not supported."""

    def __init__(self, fs: FileSystemClient, folder: str):
        self._files, self._folder = fs, folder

    def numbers(self) -> list[int]:
        """Return all version numbers in ascending order, including uncommitted ones."""
        return sorted(
            int(name[1:])
            for name in self._files.names(self._folder)
            if re.fullmatch(r"v\d{6,}", name)
        )

    def complete(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for path in map(self._path, reversed(self.numbers())):
            marker_path = f"{path}/{COMMIT_MARKER}"
            metadata_json = (
                self._files.read_text(marker_path)
                if self._files.exists(marker_path)
                else ""
            )
            if metadata_json.endswith("\n"):
                yield Version(path, json.loads(metadata_json))

    def newest_path(self) -> str:
        for version in self.complete():
            return version.path
        raise FileNotFoundError(f"{self._folder} holds no complete version")

    def unused_path(self) -> str:
        return self._path(max(self.numbers(), default=0) + 1)

    def mark_complete(self, path: str, metadata: dict) -> None:
        self._files.write_text(
            f"{path}/{COMMIT_MARKER}", json.dumps(metadata, default=str) + "\n"
        )

    def _path(self, number: int) -> str:
        return f"{self._folder}/v{number:06d}"
