"""Ingest landed vendor responses and external snapshots into the lake's bronze layer."""

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)

from marketsift.errors import NoDataError
from marketsift.operators import payloads
from marketsift.operators.calendars import collect_distinct_days
from marketsift.operators.universe import get_current_members
from marketsift.sources.datasets import SnapshotDataset
from marketsift.sources.flat_snapshots import as_bronze_prices, read_flat_snapshots
from marketsift.sources.inputs import Inputs
from marketsift.sources.lake import Lake
from marketsift.sources.scratch import materialize

log = logging.getLogger(__name__)


class _ValidatedResponses:
    """Materialized validation results, with the days that have accepted or rejected responses."""

    def __init__(self, responses: DataFrame, is_accepted: Column):
        self.rows = materialize(responses)
        self._is_accepted = is_accepted
        ingestion_date = col("ingestion_date")
        self._accepted_days, self._rejected_days, self._n_rejected = self.rows.agg(
            collect_set(when(is_accepted, ingestion_date)),
            collect_set(when(~is_accepted, ingestion_date)),
            count_if(~is_accepted),
        ).first()

    def quarantine(self, rejects: SnapshotDataset) -> None:
        """Overwrite each validated day's rejected rows, clearing days that no longer have any."""
        days_without_rejects = set(self._accepted_days) - set(self._rejected_days)
        rejects.write(self.rows.where(~self._is_accepted), emptied=days_without_rejects)

    def accepted_days(self, response_type: str) -> list[dt.date]:
        """Log the rejected count and return the days with accepted responses, or raise if none."""
        n_rejected = self._n_rejected
        if not self._accepted_days:
            raise NoDataError(
                f"no {response_type} is usable ({n_rejected} rejected); the snapshots are unchanged"
            )
        if n_rejected:
            log.warning(
                "%d requests have no usable %s; see the quarantine",
                n_rejected,
                response_type,
            )
        return self._accepted_days


def ingest_universe(inputs: Inputs, lake: Lake) -> DataFrame:
    """Write one universe snapshot per day of landed member responses, and read them back.

    Pages without a usable response are quarantined.
    """
    pages = _ValidatedResponses(
        payloads.validate_member_pages(inputs.read("member_payloads")), col("usable")
    )
    days = pages.accepted_days("member response")
    pages.quarantine(lake.rejected_pages)
    lake.bronze_universe.write(payloads.parse_members(pages.rows))
    return lake.bronze_universe.read_days(days)


def _validate_prices(responses: DataFrame, members: DataFrame) -> _ValidatedResponses:
    days = collect_distinct_days(responses, "ingestion_date")
    expected = payloads.expected_price_responses(responses, members, days)
    return _ValidatedResponses(
        payloads.validate_price_responses(expected), isnull("reason")
    )


def quarantine_price_responses(
    responses: DataFrame, members: DataFrame, lake: Lake
) -> None:
    """Validate the response for each member and day, and quarantine the invalid ones."""
    _validate_prices(responses, members).quarantine(lake.rejected_prices)


def ingest_prices(inputs: Inputs, lake: Lake) -> DataFrame:
    """Write one price snapshot per day for the lake's current members, and read them back.

    If no response is accepted, the job writes only the quarantine, with reasons, and then fails.
    """
    members = get_current_members(lake.bronze_universe.read_newest())
    validated = _validate_prices(inputs.read("price_payloads"), members)
    validated.quarantine(lake.rejected_prices)
    days = validated.accepted_days("price response")
    lake.bronze_prices.write(payloads.extract_accepted_bars(validated.rows))
    return lake.bronze_prices.read_days(days)


def ingest_price_reruns(inputs: Inputs, lake: Lake) -> None:
    """Overwrite existing price snapshots for days with accepted responses, without adding days."""
    members = get_current_members(lake.bronze_universe.read())
    is_rerun = col("ingestion_date").isin(lake.bronze_prices.days())
    validated = _validate_prices(inputs.read("price_payloads").where(is_rerun), members)
    validated.quarantine(lake.rejected_prices)
    lake.bronze_prices.write(payloads.extract_accepted_bars(validated.rows))


def _add_missing_days(df: DataFrame, snapshots: SnapshotDataset) -> None:
    snapshots.write(df.where(~col("ingestion_date").isin(snapshots.days())))


def import_snapshots(inputs: Inputs, lake: Lake, only: Column | None = None) -> None:
    """Import the input bronze tables, optionally filtered by ``only``, skipping existing days."""
    universe, prices = (
        inputs.read(name).where(lit(True) if only is None else only)
        for name in ("bronze_universe", "bronze_prices")
    )
    _add_missing_days(payloads.fold_extra_fields(universe), lake.bronze_universe)
    _add_missing_days(prices, lake.bronze_prices)


def import_flat_universe(source_dir: str, lake: Lake) -> DataFrame:
    """Import flat-layout universe snapshots into the lake, allowing their schemas to differ.

    Returns all stored universe snapshots, with the standard vendor fields flattened into columns.
    """
    lake.bronze_universe.write(
        read_flat_snapshots(lake.spark, source_dir, payloads.fold_extra_fields)
    )
    return payloads.flatten_extra_fields(lake.bronze_universe.read())


def import_flat_prices(source_dir: str, lake: Lake) -> DataFrame:
    """Import flat-layout price snapshots into the lake and profile all stored price snapshots."""
    lake.bronze_prices.write(
        read_flat_snapshots(lake.spark, source_dir, as_bronze_prices)
    )
    return (
        lake.bronze_prices.read()
        .groupBy("ingestion_date")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("symbol").alias("n_symbols"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.max("volume").alias("max_volume"),
            count_if(isnull("close")).alias("n_null_close"),
            count_if(isnull("volume")).alias("n_null_volume"),
        )
    )
