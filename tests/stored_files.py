"""Test helpers for checking which data files a job reads and writes."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path


def list_data_files(folder: str | Path) -> set[Path]:
    """Recursively list the Parquet files in a folder. Every write produces new file names."""
    return set(Path(str(folder).removeprefix("file:")).rglob("*.parquet"))


@contextmanager
def unreadable(paths: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt files so that reads fail, and assert that none are rewritten."""
    contents = {path: path.read_bytes() for path in paths}
    assert contents
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in contents.items():
        assert path.read_bytes() == bytes(len(content))
        path.write_bytes(content)


def stop(*_arguments) -> None:
    """Raise OSError to simulate a process crash at the patched step."""
    raise OSError("stopped")
