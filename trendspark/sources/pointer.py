"""A small, atomically updated pointer that readers resolve, used to commit several tables at once."""

import json
from collections.abc import Callable

from trendspark.sources.locations import Location
from trendspark.sources.versions import VersionStore

_POINTER_FILE = "pointer.json"


class VersionedPointer:
    """A JSON object under ``root``. Each version is an immutable numbered folder, and the highest is current."""

    def __init__(self, root: Location):
        self.versions = VersionStore(root)

    def read(self) -> dict:
        """Return the current state, which is empty before the first update."""
        return self._state(self.versions.newest())

    def update(self, update_fn: Callable[[dict], dict]) -> dict:
        """Replace the state with ``update_fn(state)`` and return it. The write is skipped if nothing changed.

        If a concurrent writer commits first, ``update_fn`` is retried on that writer's state, so no update is lost.
        """
        while True:
            version = self.versions.newest() or 0
            state = self._state(version)
            new_state = update_fn(state)
            try:
                if new_state != state:
                    with self.versions.commit(version + 1) as folder:
                        (folder / _POINTER_FILE).write_bytes(
                            json.dumps(new_state, indent=2).encode()
                        )
                return new_state
            except FileExistsError:
                if not self.versions.has(version + 1):
                    raise

    def _state(self, version: int | None) -> dict:
        return (
            json.loads((self.versions.folder(version) / _POINTER_FILE).read_bytes())
            if version
            else {}
        )
