"""Track which writes to a folder table an incremental consumer has yet to process."""

from __future__ import annotations

from collections.abc import Sequence

from footfall.folders import Folder
from footfall.sinks.folder import FolderTable


class IncrementalConsumer:
    """Records the IDs of processed writes as empty marker folders under ``checkpoint_folder``."""

    def __init__(self, table: FolderTable, checkpoint_folder: Folder):
        self._table = table
        self._progress = checkpoint_folder
        self._taken = set(checkpoint_folder.names("*/*/*"))

    def news(self) -> list[str]:
        """Return the IDs of unprocessed writes, to pass to ``FolderTable.read_written``."""
        return [
            write_id for write_id in self._table.writes() if write_id not in self._taken
        ]

    def take(self, write_ids: Sequence[str]) -> None:
        for write_id in write_ids:
            self._progress.create(write_id)
        self._taken.update(write_ids)
