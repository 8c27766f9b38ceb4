"""Exceptions that identify which pipeline stage failed."""

from collections.abc import Iterator
from contextlib import contextmanager


class StageError(RuntimeError):
    """Raised when a pipeline stage fails. The underlying exception is chained as the cause."""

    def __init__(self, stage_name: str, cause: Exception):
        super().__init__(f"{stage_name} stage failed: {cause}")
        self.stage = stage_name


@contextmanager
def stage(name: str) -> Iterator[None]:
    """Wrap exceptions from the block or decorated function in a ``StageError``, unless already wrapped."""
    try:
        yield
    except StageError:
        raise
    except Exception as error:
        raise StageError(name, error) from error
