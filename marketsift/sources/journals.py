"""Append-only, merge-on-read tables.

The cost of an append depends on the batch size, not the table size. To keep reads cheap, the latest
batches are periodically compacted into one *segment*, along with any older segments that are not
much larger. Each row is therefore rewritten a logarithmic number of times.

Each segment is a Parquet folder, committed by a marker file that records its batch range, so
partial writes are never read. Later appends reuse the folders of compacted segments, so a DataFrame
defined before a compaction should not be used after it.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame

from marketsift.sources import files
from marketsift.sources.datasets import Dataset

_SEGMENT_MARKER_PATTERN = re.compile(r".*/slot=(\d+)/_HOLDS_(\d+)_(\d+)_(.+)")


def keep_all(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged. This is the ``combine`` function for a plain append-only log."""
    return rows


class Segment(NamedTuple):
    """A segment's storage slot, inclusive range of batch numbers and last batch name."""

    slot: int
    first: int
    last: int
    batch: str


@dataclass(frozen=True)
class Journal(Dataset):
    """A single-writer table that merges its appended rows with ``combine`` on read.

    ``combine`` must be commutative and associative, like summing or keeping the latest version.
    """

    combine: Callable[[DataFrame], DataFrame]
    max_segments: int = 16

    def segments(self) -> list[Segment]:
        """Return the committed segments not superseded by compaction, oldest first."""
        matches = map(
            _SEGMENT_MARKER_PATTERN.fullmatch,
            files.glob(self.spark, self.path, "slot=*/_HOLDS_*"),
        )
        committed = (
            Segment(*map(int, match.groups()[:3]), match[4]) for match in matches
        )
        active = []
        for segment in sorted(
            committed, key=lambda segment: (segment.first, -segment.last)
        ):
            if not active or segment.first > active[-1].last:
                active.append(segment)
        return active

    def n_batches(self) -> int:
        """Return the number of appended batches, which is also the next batch number."""
        return max((segment.last + 1 for segment in self.segments()), default=0)

    def last_batch(self) -> str | None:
        """Return the name of the last appended batch, or ``None`` if there is none."""
        return next((segment.batch for segment in reversed(self.segments())), None)

    def entries(self) -> DataFrame:
        """Read the unmerged rows, at most one per key in each segment."""
        return self._scan(self.segments())

    def read(self) -> DataFrame:
        """Read the merged rows. The result is empty before the first append."""
        return self._combined(self.segments())

    def append(self, rows: DataFrame, batch_name: str) -> None:
        """Append a pre-merged batch unless it is a replay of the last, then compact if needed."""
        if batch_name != self.last_batch():
            batch_no = self.n_batches()
            self._write(rows, batch_no, batch_no, batch_name)
        segments = self.segments()
        if len(segments) > self.max_segments:
            sizes = [
                files.size(self.spark, self._folder(segment.slot))
                for segment in segments
            ]
            start = len(segments) - 2
            while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
                start -= 1
            self._fold(segments[start:])

    def fold(self) -> None:
        """Compact all segments into one, so reads can skip merging until the next append."""
        if len(segments := self.segments()) > 1:
            self._fold(segments)

    def _folder(self, slot: int) -> str:
        return f"{self.path}/slot={slot}"

    def _scan(self, segments: Sequence[Segment]) -> DataFrame:
        if not segments:
            return files.create_empty_df(self.spark, self.schema)
        folders = (self._folder(segment.slot) for segment in segments)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _combined(self, segments: Sequence[Segment]) -> DataFrame:
        rows = self._scan(segments)
        return self.conform(self.combine(rows)) if len(segments) > 1 else rows

    def _fold(self, segments: Sequence[Segment]) -> None:
        oldest, newest = segments[0], segments[-1]
        self._write(self._combined(segments), oldest.first, newest.last, newest.batch)

    def _write(self, rows: DataFrame, first: int, last: int, batch_name: str) -> None:
        used_slots = {segment.slot for segment in self.segments()}
        folder = self._folder(next(slot for slot in count() if slot not in used_slots))
        self.conform(rows).write.parquet(folder, mode="overwrite")
        files.touch(self.spark, f"{folder}/_HOLDS_{first}_{last}_{batch_name}")
