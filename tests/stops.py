"""Fault injection that fails a job after its output is written but before its checkpoint is committed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from airledger.sources.table import Table


@contextmanager
def stop_after_write(table_path: str, nth: int = 1) -> Iterator[None]:
    """Raise an error right after the `nth` write to the table whose path ends with `table_path`."""
    write_counter = count(1)

    def inject_failure(write_fn):
        def write_then_fail(table: Table, *args) -> None:
            write_fn(table, *args)
            if table.path.endswith(table_path) and next(write_counter) == nth:
                raise InterruptedError("stopped by the test")

        return write_then_fail

    with patch.multiple(
        Table,
        replace=inject_failure(Table.replace),
        append_missing=inject_failure(Table.append_missing),
    ):
        yield
