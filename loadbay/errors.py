"""Exceptions raised by jobs."""


class JobError(Exception):
    """Base exception for invalid job input, configuration or output."""


class SchemaMismatchError(JobError):
    """Raised when a declared input column is missing or has the wrong type."""


class CheckFailed(JobError):
    """Raised when a job's output fails validation."""


class StaleFilesError(CheckFailed):
    """Raised when a changed table's old rows remain in ``folders`` this run may not delete."""

    def __init__(self, operation: str, folders: list[str]):
        super().__init__(f"to complete the {operation}, delete: {' '.join(folders)}")
        self.folders = folders


class ConcurrentWriteError(JobError):
    """Raised when another writer commits first, making this writer's snapshot stale."""
