"""Crash-safe storage for small amounts of state, as a directory of numbered JSON files."""

from __future__ import annotations

import json

from tapemill.files.location import Location


class Journal:
    """A versioned log of immutable entries, where the latest entry is the current state."""

    def __init__(self, folder: Location):
        self.folder = folder
        self._known = max(self._numbers(), default=0)

    def latest(self) -> dict | None:
        """Return the entry with the highest version, or ``None`` if the journal is empty."""
        if self._known and not self._file(self._known).exists():
            self._known = max(self._numbers())
        while self._file(self._known + 1).exists():
            self._known += 1
        return json.loads(self._file(self._known).read_text()) if self._known else None

    def publish(self, version: int, entry: dict) -> None:
        """Commit ``entry`` as ``version``, which must directly follow the latest version. Versions start at 1.

        Raises `FileExistsError` if a concurrent writer has already committed that version.
        """
        self._file(version).publish_text(json.dumps(entry))
        self._known = version

    def supersede(self, entry: dict) -> None:
        """Commit the next entry and release the previous one. Requires exclusive use of the journal."""
        self._file(self._known + 1).reserve()
        self.publish(self._known + 1, entry)
        self._file(self._known - 1).release()

    def unused_paths(self) -> list[str]:
        """Return the paths of all entries except the latest, oldest first. They are never read again."""
        return [self._file(version).path for version in self._numbers()[:-1]]

    def _numbers(self) -> list[int]:
        return [
            int(name.removesuffix(".json"))
            for name in self.folder.names()
            if name.endswith(".json")
        ]

    def _file(self, version: int) -> Location:
        return self.folder / f"{version:012}.json"
