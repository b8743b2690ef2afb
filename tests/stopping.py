"""Fault injection helpers that simulate a job crash around version publishing."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from sparecast.sources.versions import VersionedFolder


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stopped_before_publishing(
    path_part: str, *, just_after: bool = False
) -> Iterator[None]:
    """Simulate a crash once a matching version's files are written, just before or just after it is published."""
    original_publish = VersionedFolder.publish

    def publish_with_crash(versioned_folder, folder, manifest):
        if just_after or path_part not in folder.path:
            original_publish(versioned_folder, folder, manifest)
        if path_part in folder.path:
            raise SimulatedCrash(f"stopped at {path_part}")

    with mock.patch.object(VersionedFolder, "publish", publish_with_crash):
        yield
