"""Versioned directories for outputs stored outside the catalog."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from claimcloak.errors import ReleaseError
from claimcloak.sinks import filesystem

COMMIT_MARKER = "_COMMITTED"
VERSION_NAME = re.compile(r"(?P<number>\d{10})-(?P<level>\d+)-[0-9a-f]+")


@dataclass(frozen=True)
class Version:
    """A committed write that supersedes all earlier versions with a lower `level`."""

    number: int
    level: int
    path: str


class VersionedFolder:
    """An append-only, single-writer directory of immutable versions.

    A version becomes visible only once it contains a `_COMMITTED` marker. Partial output from a
    failed write has no marker and is ignored.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def in_use(self) -> Iterator[Version]:
        """Yield the committed versions that have not been superseded, newest first."""
        min_level = 0
        for name in reversed(filesystem.list_child_names(self.spark, self.root)):
            match = VERSION_NAME.fullmatch(name)
            if not match or int(match["level"]) < min_level:
                continue
            path = f"{self.root}/{name}"
            if filesystem.exists(self.spark, f"{path}/{COMMIT_MARKER}"):
                min_level = int(match["level"])
                yield Version(int(match["number"]), min_level, path)

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(self.in_use(), None)

    def current_path(self) -> str:
        """Return the path of the latest version, or raise `ReleaseError` if there is none."""
        latest = self.latest()
        if latest is None:
            raise ReleaseError(f"Nothing has been published in {self.root}.")
        return latest.path

    @contextmanager
    def new_version(self, number: int | None = None, level: int = 0) -> Iterator[str]:
        """Yield a new version path to write to, and commit it on successful exit."""
        if number is None:
            latest = self.latest()
            number = latest.number + 1 if latest else 1
        path = f"{self.root}/{number:010d}-{level}-{uuid4().hex}"
        yield path
        filesystem.create_marker(self.spark, f"{path}/{COMMIT_MARKER}")
