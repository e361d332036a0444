"""Fault injection helpers that simulate crashes around commits and corrupt files."""

from contextlib import contextmanager

import pytest

from airledger.sources.storage import Folder


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def _crash_at_commit(*, committed: bool):
    original_create_text = Folder.create_text

    def inject_crash(folder, name, text):
        if committed:
            original_create_text(folder, name, text)
        raise SimulatedCrash("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "create_text", inject_crash)
        yield


def stop_before_commit():
    """Crash the enclosed job after it writes its data files but before it commits them to the table."""
    return _crash_at_commit(committed=False)


def stop_after_commit():
    """Crash the enclosed job after its first table commit but before it records its progress."""
    return _crash_at_commit(committed=True)


@contextmanager
def unreadable(files):
    """Temporarily overwrite the files with garbage bytes, so a job that reads one fails or returns wrong counts."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(b"?\n" * (len(content) // 2) + b"?" * (len(content) % 2))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)
