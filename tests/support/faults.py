"""Fault injection helpers that simulate a process crash at a given commit or corrupt files."""

from collections.abc import Iterable
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

from lotbook.sources.filesystem import Folder


class InjectedFailure(Exception):
    """The made-up failure."""


@contextmanager
def stop_at_commit(
    table_path: str, after: bool = False, error: type[Exception] = InjectedFailure
):
    """Raise ``error`` once, just before or after the next commit to the table at ``table_path``."""
    original_publish = Folder.publish
    pending_errors = [error("made-up failure")]

    def publish_with_failure(folder: Folder, name: str, text: str) -> None:
        should_fail = pending_errors and folder.uri.endswith(f"{table_path}/commits")
        if after or not should_fail:
            original_publish(folder, name, text)
        if should_fail:
            raise pending_errors.pop()

    with mock.patch.object(Folder, "publish", publish_with_failure):
        yield
    assert not pending_errors, f"nothing was committed to {table_path}"


@contextmanager
def unreadable(files: Iterable[Path]):
    """Temporarily overwrite files with null bytes so that any job that reads them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents, "there is no such file"
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)
