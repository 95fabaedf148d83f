"""Fault injection for simulating a node failure partway through a job."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def stopped_after(
    owner, name: str, when: Callable[..., bool] = lambda *args: True
) -> Iterator[None]:
    """Patch ``owner.name`` to raise after a call whose arguments satisfy ``when``, and assert that the block fails."""
    original = getattr(owner, name)

    def call_and_raise(*args):
        result = original(*args)
        if when(*args):
            raise InterruptedError("stopped by the test")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, name, call_and_raise)
        yield
