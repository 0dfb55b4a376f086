"""Fault injection that simulates a node failure partway through a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tallyhouse.sources.dataset import StoredTable
from tallyhouse.sources.tables import Table

_WRITE_METHODS = ("append", "overwrite_partition", "publish")


@contextmanager
def stopped_at(table: Table, after_write: bool = False) -> Iterator[None]:
    """Inject a failure just before or after the write to `table`, and assert that the block raises it."""

    def inject_failure(write_method):
        def wrapper(stored_table: StoredTable, *args, **kwargs):
            is_target = stored_table.path.endswith(f"/{table.name}.parquet")
            if after_write or not is_target:
                write_method(stored_table, *args, **kwargs)
            if is_target:
                raise RuntimeError("stopped for the test")

        return wrapper

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        for name in _WRITE_METHODS:
            patch.setattr(StoredTable, name, inject_failure(getattr(StoredTable, name)))
        yield
