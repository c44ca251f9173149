"""Fault injection helpers that crash a job between writing data and recording the commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from wardflow.sources.files import Location


class Stopped(Exception):
    """Raised to simulate a process crashing mid-job."""


@contextmanager
def stop_before_receipt(number: int) -> Iterator[None]:
    """Crash the n-th delivery in this context after it writes its rows but before its receipt."""
    original_write_text = Location.write_text
    call_counter = count(1)

    def write_or_crash(location: Location, text: str) -> None:
        if "/receipts/" in location.path and next(call_counter) == number:
            raise Stopped
        original_write_text(location, text)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(Location, "write_text", write_or_crash)
        yield
