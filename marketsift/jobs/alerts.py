"""Incrementally update alerts after a batch of bars, reading only partitions near the changes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, when, xxhash64

from marketsift.operators.bars import BAR_KEY, detect_bar_changes
from marketsift.operators.features import max_lookback_bars
from marketsift.operators.reach import (
    bar_counts,
    read_bars_for_periods,
    mark_affected,
    newest_counts,
    select_periods_near_changes,
)
from marketsift.operators.signals import SIGNAL_KEY, compute_signals, revisions
from marketsift.operators.universe import filter_active_symbols
from marketsift.settings import DEFAULTS, Settings
from marketsift.sources import schemas
from marketsift.sources.journals import Journal
from marketsift.sources.lake import Lake
from marketsift.sources.scratch import materialize
from marketsift.sources.tables import Table, UpsertTable

_BARS_SCHEMA = f"{schemas.BRONZE_PRICES}, changed_in bigint"
_COUNTS_SCHEMA = "symbol string, period string, n_bars bigint"
_MEMBERS_SCHEMA = "symbol string, is_settled boolean"
_ALERTS_SCHEMA = """
    batch_no bigint, symbol string, run_date date, change_kind string, old_score double,
    new_score double
"""
_ALERT_KINDS = {"new": "raised", "removed": "withdrawn"}


def _build_alerts(
    before_df: DataFrame, after_df: DataFrame, batch_no: int
) -> DataFrame:
    changes_df = revisions(before_df, after_df).replace(
        _ALERT_KINDS, subset="change_kind"
    )
    return changes_df.withColumn("batch_no", lit(batch_no))


@dataclass(frozen=True)
class AlertBook:
    """Tables for the current ``alerts``, their source ``bars`` and per-period bar ``counts``.

    ``notices`` is a change log with one entry per alert a batch "raised", "revised" or "withdrawn".
    ``member_notices`` logs the same for changes to ``members`` made before batch ``batch_no``.
    """

    alerts: UpsertTable
    bars: UpsertTable
    counts: Journal
    notices: Journal
    members: Table
    member_notices: Journal

    @classmethod
    def of(cls, lake: Lake) -> "AlertBook":
        """Create an AlertBook backed by tables in the given lake."""
        return cls(
            lake.daily_table("live/alerts", schemas.SIGNALS),
            lake.upsert_table(
                "live/alert_bars", _BARS_SCHEMA, lake.by_period("date"), *BAR_KEY
            ),
            lake.journal("live/alert_bar_counts", _COUNTS_SCHEMA, newest_counts),
            lake.journal("live/alert_notices", _ALERTS_SCHEMA),
            Table(lake.spark, lake.path("live/alert_members"), _MEMBERS_SCHEMA),
            lake.journal("live/alert_member_notices", _ALERTS_SCHEMA),
        )

    def follow_members(
        self, universe: DataFrame, settings: Settings = DEFAULTS
    ) -> None:
        """Backfill alerts for newly active symbols and withdraw alerts for inactive ones.

        Call this before ``revise`` whenever the universe may have changed; if it has not, no bars
        or alerts are read. Symbols whose status changed are first marked as unsettled, so the next
        call recovers from an interrupted one, even if their status has since reverted.
        """
        active_df = universe.where("is_active").select("symbol", "is_active").distinct()
        is_settled = (col("is_active") & col("is_settled")).eqNullSafe(True)
        states_df = active_df.join(self.members.read(), "symbol", "full")
        states_df = materialize(states_df.withColumn("is_settled", is_settled))
        if states_df.where(~col("is_settled")).isEmpty():
            return
        if self.bars.partitions():
            self.members.overwrite(states_df)
            self._settle(states_df, settings)
        self.members.overwrite(
            states_df.where("is_active").withColumn("is_settled", lit(True))
        )

    def revise(
        self, snapshot_df: DataFrame, universe: DataFrame, settings: Settings = DEFAULTS
    ) -> DataFrame:
        """Merge snapshot rows, however late, and raise, revise or withdraw the affected alerts.

        Only periods within the lookback range of a changed bar are read, so a snapshot with no
        changes triggers no rescoring. Returns the counts to append to ``counts`` to commit the
        batch. Until then, the batch can be retried from any point, because each changed bar is
        tagged with that append's batch number.
        """
        batch_no = self.counts.n_batches()
        is_changed = col("changed_in") == batch_no
        periods = self._merge(snapshot_df, batch_no)
        if batch_no:
            batch_counts_df = bar_counts(self._read(periods), is_changed).dropna(
                subset="first_change"
            )
        else:
            batch_counts_df = bar_counts(
                self._read(set(self.bars.partitions())), is_changed
            )
        batch_counts_df = materialize(batch_counts_df)

        lookback = max_lookback_bars(settings)
        changed_df = filter_active_symbols(batch_counts_df, universe)
        previous_df = self.counts.entries().join(changed_df, "symbol", "left_semi")
        counts_df = newest_counts(
            changed_df.unionByName(previous_df, allowMissingColumns=True)
        )
        periods_to_read_df = materialize(
            select_periods_near_changes(counts_df, lookback)
        )
        if not periods_to_read_df.isEmpty():
            bars_df = mark_affected(
                read_bars_for_periods(periods_to_read_df, self._read),
                is_changed,
                lookback,
            )
            self._rescore(
                bars_df.drop("ingestion_date", "changed_in", "period"),
                batch_no,
                settings,
            )
        return batch_counts_df

    def _read(self, periods: set[str]) -> DataFrame:
        return self.bars.read_partitions(periods).withColumn(
            "period", self.bars.partitioning.value
        )

    def _merge(self, snapshot_df: DataFrame, batch_no: int) -> set[str]:
        """Upsert the latest bars, tag changes with ``batch_no`` and return the input's periods."""
        periods = self.bars.partitioning.values_in(snapshot_df)
        updates_df = detect_bar_changes(self.bars.read_partitions(periods), snapshot_df)
        changed_in = when(col("change_kind") != "confirmed", batch_no)
        self.bars.upsert(updates_df.withColumn("changed_in", changed_in))
        return periods

    def _rescore(self, bars_df: DataFrame, batch_no: int, settings: Settings) -> None:
        """Recompute alerts for affected bars, log the changes, then replace the stored alerts."""
        scored_df = (
            compute_signals(bars_df, settings)
            .where("is_affected")
            .select(self.alerts.columns)
        )
        scored_df = materialize(scored_df)
        stored_df = self.alerts.read_partitions(
            self.alerts.partitioning.values_in(scored_df)
        )
        before_df = stored_df.join(scored_df, list(SIGNAL_KEY), "left_semi")
        after_df = scored_df.where("passed")
        self.notices.append(_build_alerts(before_df, after_df, batch_no), str(batch_no))
        self.alerts.replace(before_df, after_df)

    def _settle(self, states_df: DataFrame, settings: Settings) -> None:
        """Recompute and replace all alerts for unsettled symbols, logging the changes."""
        pending_df = states_df.where(~col("is_settled"))
        batch_no = self.counts.n_batches()
        bars_df = filter_active_symbols(
            self.bars.read().drop("ingestion_date", "changed_in"), pending_df
        )
        before_df = self.alerts.read().join(
            states_df.where("is_settled"), "symbol", "left_anti"
        )
        after_df = materialize(
            compute_signals(bars_df, settings)
            .where("passed")
            .select(self.alerts.columns)
        )
        # Hash the membership changes into the idempotency key so retries don't log duplicates.
        change_hash = pending_df.agg(
            F.hex(bit_xor(xxhash64("symbol", "is_active")))
        ).first()[0]
        self.member_notices.append(
            _build_alerts(before_df, after_df, batch_no), f"{batch_no}.{change_hash}"
        )
        self.alerts.replace(before_df, after_df)
