"""Fault injection helpers that fail a job immediately before or after its commit."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from fluidledger.sources.store import TableStore


@contextmanager
def stopped_before_commit() -> Iterator[None]:
    """Simulate a crash after the enclosed job writes its files but before it commits them."""
    with (
        patch.object(TableStore, "commit", side_effect=RuntimeError("power cut")),
        pytest.raises(Exception, match="power cut"),
    ):
        yield


@contextmanager
def stopped_after_commit() -> Iterator[None]:
    """Simulate a crash after the enclosed job commits but before it reports success."""
    original_commit = TableStore.commit

    def commit_then_fail(store: TableStore, **metadata: object) -> None:
        original_commit(store, **metadata)
        raise RuntimeError("power cut")

    with patch.object(TableStore, "commit", commit_then_fail), pytest.raises(
        Exception, match="power cut"
    ):
        yield
