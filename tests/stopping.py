"""Fault injection: simulate a job crash after the data is written but before its commit marker is created."""

from unittest.mock import patch

from ratewright.sources.files import HadoopPath


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def crash_at_marker(path_fragment: str):
    """Return a patch that raises `SimulatedCrash` instead of writing a marker whose path contains `path_fragment`."""
    original_touch = HadoopPath.touch

    def touch_or_crash(path: HadoopPath) -> None:
        if path_fragment in path.uri:
            raise SimulatedCrash(f"stopped at {path_fragment}")
        original_touch(path)

    return patch.object(HadoopPath, "touch", touch_or_crash)
