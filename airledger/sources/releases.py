"""Versioned releases that replace a folder's contents atomically, so readers never see partial writes."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from airledger.sources.files import Location

_RELEASE_PATTERN = re.compile(r"release=(\d{6,})")
_FINISHED = "_FINISHED"


class ReleaseStore:
    """Numbered release folders that are immutable once committed. The latest committed release is current.

    An interrupted run leaves at most one uncommitted folder, which readers ignore and the next run
    skips. Concurrent writers are not supported.
    """

    def __init__(self, root: Location) -> None:
        self.root = root

    def folder(self, number: int) -> Location:
        return self.root / f"release={number:06d}"

    def numbers(self) -> list[int]:
        """Return all release numbers, committed or not, newest first."""
        matches = (
            _RELEASE_PATTERN.fullmatch(entry.name) for entry in self.root.entries()
        )
        return sorted((int(match[1]) for match in matches if match), reverse=True)

    def finished(self) -> Iterator[Location]:
        """Iterate over committed releases, newest first."""
        return (
            folder
            for folder in map(self.folder, self.numbers())
            if (folder / _FINISHED).exists()
        )

    def current(self) -> Location | None:
        return next(self.finished(), None)

    def stopped(self) -> Location | None:
        """Return the latest release if it is uncommitted, otherwise None."""
        latest = next(map(self.folder, self.numbers()), None)
        return latest if latest and not (latest / _FINISHED).exists() else None

    def require_current(self) -> Location:
        current = self.current()
        if current is None:
            raise FileNotFoundError(f"nothing has been written to {self.root.path} yet")
        return current

    @contextmanager
    def draft(self) -> Iterator[Location]:
        """Yield a new release folder, and commit it as current only if the block exits without an exception."""
        folder = self.folder(max(self.numbers(), default=0) + 1).create_own_folder()
        yield folder
        (folder / _FINISHED).write_text("")

    def superseded(self) -> list[Location]:
        """Return the releases older than the current one."""
        current = self.current()
        folders = [self.folder(number) for number in self.numbers()]
        return (
            folders[[folder.path for folder in folders].index(current.path) + 1 :]
            if current
            else []
        )
