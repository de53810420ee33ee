"""Lease-based mutual exclusion between runs that share a directory."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from worthcast.errors import RunInProgressError
from worthcast.sources.files import Files


@contextmanager
def exclusive_run(
    files: Files, folder: str, lease_seconds: float = 120
) -> Iterator[None]:
    """Acquire the lease on `folder`, or raise `RunInProgressError` if another run holds it.

    Each run creates its lock file before checking for others, so at least one of two concurrent runs detects the
    conflict. A heartbeat thread renews the lease. A killed run's lock file is ignored once it is `lease_seconds`
    older than the new one, by the file system's clock, so stale locks need no manual cleanup.
    """
    stop_event = threading.Event()

    def renew_lease(lock_name: str) -> None:
        while not stop_event.wait(lease_seconds / 4):
            files.write_text(f"{folder}/{lock_name}")

    with files.scratch_file(folder) as lock_name:
        lock_mtimes = {
            entry.path.rpartition("/")[2]: entry.modified
            for entry in files.glob(f"{folder}/*")
        }
        now = lock_mtimes.pop(lock_name)
        if any(now - renewed_at < lease_seconds for renewed_at in lock_mtimes.values()):
            raise RunInProgressError(f"Another run holds the lease in {folder}")

        heartbeat_thread = threading.Thread(
            target=renew_lease, args=(lock_name,), daemon=True
        )
        heartbeat_thread.start()
        try:
            yield
        finally:
            stop_event.set()
            heartbeat_thread.join()
