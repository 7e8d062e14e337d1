"""Find obsolete warehouse data. Deletion is left to the operator because readers may still be using it."""

from __future__ import annotations

from collections.abc import Iterator

from tillhouse.sources.files import Location
from tillhouse.sources.writes import WriteLog


def find_superseded_folders(root: Location) -> Iterator[Location]:
    """Yield old table versions, releases and master copies under `root`, safe to delete once all runs finish."""
    write_log = WriteLog(root)
    if published := write_log.published():
        yield from write_log.superseded()
        root = write_log.folder(published[-1].number)
    # Recurse into a release's nested tables, but skip partition directories (`<column>=<value>`).
    for folder in root.subfolders() if root.exists() else []:
        if "=" not in folder.path.rpartition("/")[2]:
            yield from find_superseded_folders(folder)
