"""Fault injection that crashes a job after an output is written but before it is committed."""

import contextlib
import itertools
from collections.abc import Iterator

import pytest

from spokewind.sources.outputs import VersionedOutput


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextlib.contextmanager
def stop_before_finishing(output: str, occasion: int = 1) -> Iterator[None]:
    """Raise :class:`SimulatedCrash` instead of committing an output version.

    Only commit number ``occasion`` (1-based) to a root path ending with ``output`` fails.
    """
    original_finish = VersionedOutput.finish
    commit_counter = itertools.count(1)

    def finish_or_crash(
        versioned_output: VersionedOutput, folder: str, **metadata
    ) -> None:
        if versioned_output.root.endswith(output) and next(commit_counter) == occasion:
            raise SimulatedCrash(f"stopped in {output}")
        original_finish(versioned_output, folder, **metadata)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedOutput, "finish", finish_or_crash)
        yield
