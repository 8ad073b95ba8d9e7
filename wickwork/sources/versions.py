"""Immutable, versioned storage used for all job output.

Each write goes to a new ``version=<name>/attempt=<id>`` folder and is committed by adding a marker file.
Readers see only committed folders, so an interrupted job never exposes partial output. Existing data
is never overwritten or deleted. Concurrent writers to the same folder are not supported.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import SparkSession

from wickwork.sources import files

VERSION_FORMAT = "%Y%m%d_%H%M%S"
_COMPLETION_MARKER = "_COMPLETE"


def parse_version_time(version: str) -> datetime:
    """Parse a version name such as ``20250630_120000`` into a UTC datetime."""
    return datetime.strptime(version, VERSION_FORMAT).replace(tzinfo=UTC)


@dataclass(frozen=True)
class VersionStore:
    """A store of immutable versions under ``root``."""

    spark: SparkSession
    root: str

    def folders(self) -> dict[str, str]:
        """Map each committed version to its folder, sorted by version name."""
        version_folders = {}
        for marker_path in files.glob_paths(
            self.spark, self.root, f"version=*/attempt=*/{_COMPLETION_MARKER}"
        ):
            version, attempt, _ = marker_path.rsplit("/", 3)[1:]
            version_folders[version.removeprefix("version=")] = (
                f"{self.root}/{version}/{attempt}"
            )
        return dict(sorted(version_folders.items()))

    def locate(self, version: str | None = None) -> tuple[str, str]:
        """Return the name and folder of ``version``, defaulting to the latest by name."""
        folders = self.folders()
        if not folders:
            raise FileNotFoundError(f"There is no complete version in {self.root}.")
        version = version or max(folders)
        if version not in folders:
            raise FileNotFoundError(
                f"There is no version {version!r} in {self.root}; the newest is {max(folders)}."
            )
        return version, folders[version]

    def notes(self, version: str | None = None) -> dict[str, Any]:
        """Return the metadata stored with a version."""
        return json.loads(
            files.read_text(
                self.spark, f"{self.locate(version)[1]}/{_COMPLETION_MARKER}"
            )
        )

    def newest_if(self, **notes: Any) -> str | None:
        """Return the latest version if its metadata contains ``notes``, so resumed jobs can skip completed steps."""
        latest = max(self.folders(), default=None)
        return (
            latest if latest and notes.items() <= self.notes(latest).items() else None
        )

    def next_name(self) -> str:
        """Return the current UTC time as a version name, advanced past existing timestamps if necessary."""
        timestamps = [
            parse_version_time(name)
            for name in self.folders()
            if re.fullmatch(r"\d{8}_\d{6}", name)
        ]
        return max(
            [datetime.now(UTC), *(ts + timedelta(seconds=1) for ts in timestamps)]
        ).strftime(VERSION_FORMAT)

    @contextmanager
    def create(self, version: str, **notes: Any) -> Iterator[str]:
        """Yield the output folder for a new version and commit it if no error occurs."""
        if not re.fullmatch(r"[\w.-]+", version, re.ASCII):
            raise ValueError(
                f"A version name takes letters, digits, '_', '.' and '-', not {version!r}."
            )
        if version in self.folders():
            raise FileExistsError(f"Version {version!r} already exists in {self.root}.")
        folder = f"{self.root}/version={version}/attempt=a{uuid.uuid4().hex[:12]}"
        yield folder
        files.write_text(
            self.spark, f"{folder}/{_COMPLETION_MARKER}", json.dumps(notes)
        )
