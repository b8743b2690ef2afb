"""Versioned folders for replacing a dataset atomically.

Every write goes to a new numbered folder and is committed by writing its manifest. An interrupted run
therefore leaves the previous version current, a job can read the table it is replacing, and nothing
has to be deleted. Version numbers are reserved sequentially with empty marker files, so binary search
finds the latest regardless of how many versions exist or have been removed.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from typing import Any, NamedTuple

from sparecast.sources.filesystem import Location

MANIFEST_FILE = "_manifest.json"
CLAIMS_FOLDER = "_claims"


class Version(NamedTuple):
    folder: Location
    manifest: dict[str, Any]


class VersionedFolder:
    """Manages the versions of one dataset. Assumes a single writer at a time."""

    def __init__(self, root: Location):
        self.root = root

    def current(self) -> Version | None:
        """Return the latest published version, if any."""
        for number in range(self._last_number(), 0, -1):
            folder = self._folder(number)
            manifest = folder / MANIFEST_FILE
            if manifest.exists():
                return Version(folder, manifest.read_json())
        return None

    def require_current(self) -> Version:
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"{self.root.path} has no finished version")
        return version

    def next_folder(self) -> Location:
        """Reserve the next version and return its folder, skipping any left by interrupted runs."""
        number = self._last_number() + 1
        self._claim(number).claim()
        return self._folder(number)

    def publish(self, folder: Location, manifest: dict[str, Any]) -> None:
        """Commit a fully written folder as the current version."""
        (folder / MANIFEST_FILE).write_json(manifest)

    def superseded(self) -> list[str]:
        """List the older folders that the current version does not reference, for a retention job to remove."""
        version = self.current()
        if version is None:
            return []
        referenced_paths = [
            *version.manifest.get("shards", {}).values(),
            *version.manifest.get("parts", ()),
        ]
        referenced_folders = {path.split("/")[0] for path in referenced_paths}
        unused_folders = [
            name
            for name in self.root.children()
            if re.fullmatch(r"v[0-9]+", name) and name not in referenced_folders
        ]
        return [
            f"{self.root.path}/{name}"
            for name in unused_folders
            if int(name[1:]) < int(version.folder.name[1:])
        ]

    def _last_number(self) -> int:
        def is_available(number: int) -> bool:
            return not (self._claim(number).exists() or self._folder(number).exists())

        upper_bound = 1
        while not is_available(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_available
            )
            - 1
        )

    def _claim(self, number: int) -> Location:
        return self.root / f"{CLAIMS_FOLDER}/{number}"

    def _folder(self, number: int) -> Location:
        return self.root / f"v{number:05d}"
