"""Fault injection: stop a job after its output is written but before it is published."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from roadpace.sources.folders import ManagedFolder


class Stopped(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stopping_at_publish(number: int, table: str = "") -> Iterator[None]:
    """Raise `Stopped` instead of publishing the `number`-th version of the tables whose path ends in `table`."""
    original_move = ManagedFolder.move_to
    publish_counter = count(1)

    def move_or_raise(staged, destination):
        if f"{table}/_pending/" in staged.path and next(publish_counter) == number:
            raise Stopped
        original_move(staged, destination)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ManagedFolder, "move_to", move_or_raise)
        yield
