"""Fault injection helper that simulates a job crash at a chosen point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest import mock

import pytest

_MESSAGE = "stopped by the test"


@contextmanager
def stop_at(
    owner: type, method: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a failure before (or ``after``) the given method call and assert the block raises."""
    original_method = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original_method(*args, **kwargs)
        if after:
            original_method(*args, **kwargs)
        raise RuntimeError(_MESSAGE)

    with mock.patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match=_MESSAGE
    ):
        yield
