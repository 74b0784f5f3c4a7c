"""Select featured symbols from the daily shortlists sequentially, subject to a cooldown."""

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa


def feature_in_turn(
    batches: Iterable[pa.RecordBatch], per_day: int, cooldown_days: int
) -> Iterator[pa.RecordBatch]:
    """Keep each day's top candidates not in cooldown, from rows sorted by ``day_no`` and rank."""
    next_eligible_day = Counter()
    n_featured = Counter()

    def assign_rank(symbol: str, day_no: int) -> int | None:
        if day_no < next_eligible_day[symbol] or n_featured[day_no] == per_day:
            return None
        next_eligible_day[symbol] = day_no + cooldown_days + 1
        n_featured[day_no] += 1
        return n_featured[day_no]

    for batch in batches:
        ranks = pa.array(
            map(assign_rank, batch["symbol"].to_pylist(), batch["day_no"].to_pylist()),
            pa.int32(),
        )
        yield batch.append_column("feature_rank", ranks).filter(ranks.is_valid())
