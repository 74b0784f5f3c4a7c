"""Maintain the symbol table and current membership from a stream of universe snapshot rows."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketsift.operators.universe import aggregate_listing_state, mark_current
from marketsift.sources.lake import Lake
from marketsift.sources.tables import UpsertTable
from marketsift.streaming.feed import StreamContext

_STATE_SCHEMA = """
    symbol string, company_name string, sector string, sub_sector string,
    first_seen date, last_seen date, n_snapshots int
"""


def _get_state_table(lake: Lake) -> UpsertTable:
    return lake.upsert_table(
        "live/universe", _STATE_SCHEMA, lake.by_hash("symbol"), "symbol"
    )


def start_universe_state(feed: StreamContext) -> StreamingQuery:
    """Upsert each symbol's latest attributes and snapshot stats, regardless of arrival order."""
    return feed.update(
        "universe",
        aggregate_listing_state(feed.inputs.stream("bronze_universe")),
        _get_state_table(feed.lake).upsert,
    )


def universe_state(lake: Lake) -> DataFrame:
    """Read the symbol table. ``is_current`` is derived on read, so removals need no row rewrite."""
    return mark_current(_get_state_table(lake).read())
