"""Map-side deduplication to reduce the number of shuffled rows."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def first_per_key(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Keep the first row for each key within each batch."""
    for batch in batches:
        indexed_keys = pa.table(batch.select(key)).append_column(
            "row", [np.arange(batch.num_rows)]
        )
        first_rows = indexed_keys.group_by(key, use_threads=False).aggregate(
            [("row", "min")]
        )
        yield batch.take(first_rows["row_min"].combine_chunks())
