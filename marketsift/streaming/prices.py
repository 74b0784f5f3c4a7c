"""Price streams: bronze ingestion, silver upserts and alert generation."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, count, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from marketsift.functions.text import fill_template, fill_null
from marketsift.jobs.alerts import AlertBook
from marketsift.jobs.silver import merge_prices
from marketsift.operators import payloads
from marketsift.operators.ranking import latest_per_key, select_upserts
from marketsift.operators.signals import BRIEF_COLUMNS, SIGNAL_KEY
from marketsift.operators.universe import conform_universe, get_current_members
from marketsift.sources.journals import Journal
from marketsift.sources.lake import Lake
from marketsift.sources.pieces import SnapshotPieces
from marketsift.sources.scratch import materialize
from marketsift.streaming.feed import StreamContext

_REQUEST_KEY = list(payloads.PRICE_REQUEST_KEY)
_RESPONSE_STATUS_SCHEMA = """
    symbol string, ingestion_date date, fetched_at timestamp, response_id bigint, reason string,
    home string
"""


def _get_response_status_journal(lake: Lake) -> Journal:
    """Return the journal of each request's latest response, rejection reason and snapshot piece."""
    # Keying by date first sorts compacted rows by date, so a batch's scan can skip most of them.
    select_latest = partial(
        latest_per_key, key=_REQUEST_KEY[::-1], precedence=payloads.RESPONSE_ORDER
    )
    return lake.journal("live/price_verdicts", _RESPONSE_STATUS_SCHEMA, select_latest)


def _apply_validated_responses(
    validated_df: DataFrame, existing_df: DataFrame, lake: Lake
) -> None:
    """Delete rows from superseded responses and write the new rows to bronze or quarantine."""
    is_accepted = isnull("reason")
    date_col = col("ingestion_date")
    superseded_df = existing_df.join(validated_df, _REQUEST_KEY, "left_semi").select(
        date_col, "reason", "home"
    )
    changes = (
        validated_df.select(date_col, "reason")
        .unionByName(superseded_df, allowMissingColumns=True)
        .groupBy(date_col, is_accepted)
        .agg(collect_set("home"), bool_or(isnull("home")))
    )
    changes = {
        (date, accepted): (stale_pieces, has_new)
        for date, accepted, stale_pieces, has_new in changes.collect()
    }
    for accepted, snapshot_table, output_df in (
        (
            True,
            lake.bronze_prices,
            payloads.extract_accepted_bars(validated_df, "home"),
        ),
        (False, lake.rejected_prices, payloads.get_rejected_responses(validated_df)),
    ):
        for date in sorted({date for date, _ in changes}):
            stale_pieces, has_new = changes.get((date, accepted), ([], False))
            pieces = SnapshotPieces.of(snapshot_table, date)
            pieces.take_over(
                existing_df.where((date_col == date) & (is_accepted == accepted))
            )
            if stale_pieces:
                pieces.withdraw(validated_df.where(date_col == date), stale_pieces)
            if has_new:
                pieces.add(output_df.where(date_col == date))


def start_price_ingest(feed: StreamContext) -> StreamingQuery:
    """Route incoming price responses for current members to bronze or quarantine.

    Each micro-batch appends its own pieces to a daily snapshot. Existing pieces change only when a
    later response supersedes an earlier one, whose rows are deleted even if there are none to
    replace them. The status journal identifies the piece holding those rows, so only that piece is
    rewritten. The journal is committed last, which makes batch retries idempotent.
    """
    members_df = materialize(get_current_members(feed.inputs.read("bronze_universe")))
    status_journal = _get_response_status_journal(feed.lake)
    bucket = feed.lake.by_hash("symbol").value

    def ingest_batch(batch_df: DataFrame) -> DataFrame:
        min_date, max_date = batch_df.agg(
            F.min("ingestion_date"), F.max("ingestion_date")
        ).first()
        existing_df = status_journal.read().where(
            col("ingestion_date").between(min_date, max_date)
        )
        incoming_df = payloads.get_latest_price_calls(batch_df, members_df)
        upserts_df = materialize(
            select_upserts(
                incoming_df, existing_df, _REQUEST_KEY, payloads.RESPONSE_ORDER
            )
        )
        piece_id = fill_template(
            "{number}_{part}", number=lit(status_journal.n_batches()), part=bucket
        )
        validated_df = payloads.validate_price_responses(
            payloads.get_responses_for_calls(batch_df, upserts_df)
        )
        validated_df = materialize(validated_df.withColumn("home", piece_id))
        _apply_validated_responses(validated_df, existing_df, feed.lake)
        return validated_df

    return feed.record(
        "price_verdicts",
        feed.inputs.stream("price_payloads"),
        status_journal,
        ingest_batch,
    )


def price_ingest_status(lake: Lake) -> DataFrame:
    """Return each request's latest response ``status``, stored bar count and last bar date."""
    bar_stats_df = (
        lake.bronze_prices.read()
        .groupBy(_REQUEST_KEY)
        .agg(count("*").alias("n_bars"), F.max("date").alias("last_date"))
    )
    status_df = (
        _get_response_status_journal(lake)
        .read()
        .select(
            *_REQUEST_KEY,
            "response_id",
            fill_null("reason", "accepted").alias("status")
        )
    )
    return status_df.join(bar_stats_df, _REQUEST_KEY, "left").fillna({"n_bars": 0})


def start_price_upserts(feed: StreamContext) -> StreamingQuery:
    """Upsert into the merged price table, with precedence by snapshot date, not arrival order."""
    snapshots_df = feed.inputs.stream("bronze_prices")
    return feed.update(
        "prices",
        snapshots_df,
        lambda batch_df: merge_prices(batch_df, feed.lake.merged_prices),
    )


def merged_prices(lake: Lake) -> DataFrame:
    """Read the merged price table, with the ``ingestion_date`` of each bar."""
    return lake.merged_prices.read().drop("change_kind")


def start_alerts(feed: StreamContext) -> StreamingQuery:
    """Create, update and retract alerts as bars and their corrections arrive.

    A correction of any age affects up to a year of later signals, so the stream stores bars in its
    own state table and rescores those around each change. Membership is read at every startup,
    when alerts are backfilled for new members and deleted for retired ones.
    """
    listings_df = feed.inputs.read("bronze_universe")
    alert_book = AlertBook.of(feed.lake)
    universe_df = materialize(
        conform_universe(listings_df, feed.settings.retire_former_members)
    )
    alert_book.follow_members(universe_df, feed.settings)
    update_alerts = partial(
        alert_book.revise, universe=universe_df, settings=feed.settings
    )
    return feed.record(
        "alerts", feed.inputs.stream("bronze_prices"), alert_book.counts, update_alerts
    )


def alerts(lake: Lake) -> DataFrame:
    """Read the active alerts: bars that pass the screen given all data received so far."""
    return AlertBook.of(lake).alerts.read().select(*SIGNAL_KEY, *BRIEF_COLUMNS)
