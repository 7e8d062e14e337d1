"""An atomic commit protocol for output directories that works on any file system.

Each write goes to its own `write=<n>` directory and is published by creating an empty marker in `_published`.
Nothing is overwritten or moved, so an interrupted job leaves previously published data intact.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from typing import NamedTuple

from tillhouse.sources.files import Location

FULL = "full"
PART = "part"

_log = logging.getLogger(__name__)


class Write(NamedTuple):
    """A write log entry. A `FULL` write supersedes all earlier writes; a `PART` write is incremental."""

    number: int
    kind: str = FULL
    batch: str = ""


def writes_since_last_full(writes: Sequence[Write]) -> Sequence[Write]:
    """Return the last full write and all later writes, or every write if none is full."""
    start = max(
        (index for index, write in enumerate(writes) if write.kind == FULL), default=0
    )
    return writes[start:]


class WriteLog:
    """A commit log of the numbered write directories under one location. Assumes a single writer at a time."""

    def __init__(self, location: Location) -> None:
        self._location = location
        self._markers = location / "_published"

    def folder(self, number: int) -> Location:
        """Return the directory for the given write number."""
        return self._location / f"write={number}"

    def published(self) -> list[Write]:
        """Return the published writes, oldest first."""
        markers = [name.split("-", 2) for name in self._markers.names()]
        return sorted(
            Write(int(number), kind, batch) for number, kind, batch in markers
        )

    def superseded(self) -> list[Location]:
        """Return the directories replaced by a later full write or abandoned before a later write was published."""
        active_numbers = {
            write.number for write in writes_since_last_full(self.published())
        }
        all_numbers = [
            int(name.removeprefix("write="))
            for name in self._location.names()
            if name.startswith("write=")
        ]
        return [
            self.folder(number)
            for number in all_numbers
            if number not in active_numbers and number < max(active_numbers, default=0)
        ]

    def pattern(self) -> str:
        """Return a glob that matches exactly the published directories."""
        numbers = ",".join(str(write.number) for write in self.published())
        return f"{self._location.path}/write={{{numbers}}}"

    def publish(self, write: Write) -> None:
        """Commit a write by creating its marker file, which atomically makes it visible to readers."""
        (self._markers / "-".join(map(str, write))).touch()
        _log.info("published %s", self.folder(write.number).path)

    def next_number(self, published_writes: Sequence[Write]) -> int:
        """Return the next write number, skipping orphaned directories left by interrupted jobs."""
        last_number = max((write.number for write in published_writes), default=0)
        return next(
            number
            for number in count(last_number + 1)
            if not self.folder(number).exists()
        )

    @contextmanager
    def new(self, kind: str = FULL) -> Iterator[Location]:
        """Yield a new write directory and publish it if the block succeeds."""
        number = self.next_number(self.published())
        yield self.folder(number)
        self.publish(Write(number, kind))
