"""Brute-force reference tests for queries that have no single-statement SQL equivalent."""

import datetime as dt
import json
from bisect import bisect_left, bisect_right
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pytest

from marketsift.plans import indicators, lake, news, signals, sql, streams, studies
from tests.comparison import assert_same_rows, run_sql, run_reference_query

REPLACE_DAYS_SQL = """
    SELECT * FROM {table} WHERE ingestion_date NOT IN (SELECT ingestion_date FROM fresh)
    UNION ALL BY NAME SELECT * FROM fresh
"""


def build_refreshed_bronze(folder: str) -> dict[str, pa.Table]:
    universe = run_sql(
        REPLACE_DAYS_SQL.format(table="bronze_universe"),
        folder,
        fresh=run_reference_query("ingest_universe", folder),
    )
    new_prices = run_reference_query("ingest_prices", folder, bronze_universe=universe)
    prices = run_sql(
        REPLACE_DAYS_SQL.format(table="bronze_prices"), folder, fresh=new_prices
    )
    return {"bronze_universe": universe, "bronze_prices": prices}


def compute_signal_runs(folder: str) -> dict[str, pa.Table]:
    previous_prices = run_sql(
        "FROM bronze_prices WHERE ingestion_date < (SELECT max(ingestion_date) FROM bronze_prices)",
        folder,
    )
    return {
        "latest": run_reference_query("signal_backfill", folder),
        "previous": run_reference_query(
            "signal_backfill", folder, bronze_prices=previous_prices
        ),
    }


def test_full_refresh_matches_sequential_steps(spark, folder):
    bronze = build_refreshed_bronze(folder)
    expected = run_sql(
        """SELECT p.*, company_name, sector, is_active IS TRUE AS is_active
           FROM p LEFT JOIN u USING (symbol)""",
        p=run_reference_query("silver_price_daily", **bronze),
        u=run_reference_query("silver_universe", **bronze),
    )
    assert_same_rows(lake.full_refresh(spark, folder), expected)


def diff_signal_runs(previous: pa.Table, latest: pa.Table) -> pa.Table:
    return run_sql(
        """SELECT symbol, run_date,
                  CASE WHEN o.passed IS NULL THEN 'new' WHEN n.passed IS NULL THEN 'removed'
                       ELSE 'revised' END AS change_kind,
                  o.interestingness_score AS old_score, n.interestingness_score AS new_score,
                  o.event_flag_count AS old_flag_count, n.event_flag_count AS new_flag_count,
                  o.passed AS old_passed, n.passed AS new_passed
           FROM latest n FULL JOIN previous o USING (symbol, run_date)
           WHERE old_flag_count IS DISTINCT FROM new_flag_count
              OR abs(old_score - new_score) > 0.0001""",
        previous=previous,
        latest=latest,
    )


def test_signal_revisions_match_diff_of_full_runs(spark, folder):
    expected = diff_signal_runs(**compute_signal_runs(folder))
    assert_same_rows(signals.signal_revisions(spark, folder), expected)


def test_alert_notices_match_diff_of_full_runs(spark, folder):
    runs = compute_signal_runs(folder)
    passed_signals = {
        name: run_sql("FROM run WHERE passed", run=run) for name, run in runs.items()
    }
    expected = run_sql(
        """SELECT symbol, run_date,
                  CASE change_kind WHEN 'new' THEN 'raised' WHEN 'removed' THEN 'withdrawn'
                       ELSE 'revised' END AS change_kind, old_score, new_score
           FROM differences""",
        differences=diff_signal_runs(**passed_signals),
    )
    assert expected.num_rows > 0
    assert_same_rows(signals.alert_notices(spark, folder), expected)


def test_rerun_revisions_match_diff_of_full_runs(spark, folder):
    rerun_prices = run_sql(
        "FROM landed WHERE ingestion_date IN (SELECT ingestion_date FROM bronze_prices)",
        folder,
        landed=run_reference_query("ingest_prices", folder),
    )
    updated_prices = run_sql(
        REPLACE_DAYS_SQL.format(table="bronze_prices"), folder, fresh=rerun_prices
    )
    expected = diff_signal_runs(
        run_reference_query("signal_backfill", folder),
        run_reference_query("signal_backfill", folder, bronze_prices=updated_prices),
    )
    assert "removed" in expected["change_kind"].to_pylist()
    assert_same_rows(signals.signal_rerun_revisions(spark, folder), expected)


def test_catch_up_matches_diff_of_partial_and_full_backfills(spark, folder):
    partial_bronze = {
        table: run_sql(f"FROM {table} WHERE day(ingestion_date) % 2 = 0", folder)
        for table in ("bronze_prices", "bronze_universe")
    }
    expected = run_sql(
        """SELECT run_date, symbol,
                  CASE WHEN o.signal_rank IS NULL THEN 'entered'
                       WHEN n.signal_rank IS NULL THEN 'left'
                       WHEN o.signal_rank <> n.signal_rank THEN 'moved'
                       ELSE 'kept' END AS change_kind,
                  o.signal_rank AS old_rank, n.signal_rank AS new_rank,
                  o.interestingness_score AS old_score, n.interestingness_score AS new_score
           FROM o FULL JOIN n USING (run_date, symbol)""",
        o=run_reference_query("screen_backfill", **partial_bronze),
        n=run_reference_query("screen_backfill", folder),
    )
    assert_same_rows(lake.lake_catch_up(spark, folder), expected)


def test_signal_dedup_keeps_highest_score_across_runs(spark, folder):
    expected = run_sql(
        """SELECT symbol, run_date, kept_run, count(*) OVER rivals::INT AS n_runs,
                  z_ret_1d, rvol_60, event_flag_count, interestingness_score
           FROM (SELECT *, 'latest' AS kept_run, 1e-6 AS head_start FROM latest
                 UNION ALL SELECT *, 'previous', 0 FROM previous)
           WINDOW rivals AS (PARTITION BY symbol, run_date)
           QUALIFY row_number() OVER (
               rivals ORDER BY interestingness_score + head_start DESC) = 1""",
        **compute_signal_runs(folder),
    )
    assert_same_rows(signals.best_signal_dedup(spark, folder), expected)


def test_adjusted_signals_match_diff_of_raw_and_adjusted_runs(spark, folder):
    adjusted_bars, factors = [], {}
    for row in (
        run_reference_query("silver_price_daily", folder).sort_by("date").to_pylist()
    ):
        if (row["close"] or 0) > 0 and (row["adj_close"] or 0) > 0:
            factors[row["symbol"]] = row["adj_close"] / row["close"]
        factor = factors.get(row["symbol"], 1.0)
        for column, scale in {
            "high": factor,
            "low": factor,
            "close": factor,
            "volume": 1 / factor,
        }.items():
            row[column] = None if row[column] is None else round(row[column] * scale, 8)
        adjusted_bars.append(row | {"factor": factor, "ingestion_date": row["date"]})
    bars = pa.Table.from_pylist(adjusted_bars)
    expected = run_sql(
        """SELECT r.symbol, r.run_date, if(r.passed, 'false_alarm', 'missed') AS verdict,
                  r.interestingness_score AS raw_score,
                  a.interestingness_score AS adjusted_score, factor
           FROM r JOIN a USING (symbol, run_date)
           JOIN bars ON bars.symbol = r.symbol AND date = r.run_date
           WHERE r.passed <> a.passed""",
        r=run_reference_query("signal_backfill", folder),
        a=run_reference_query("signal_backfill", folder, bronze_prices=bars),
        bars=bars,
    )
    assert_same_rows(indicators.adjusted_signals(spark, folder), expected)


def test_point_in_time_signals_match_daily_run_per_snapshot(spark, folder):
    replays = []
    for as_of in run_sql("SELECT DISTINCT ingestion_date FROM bronze_prices", folder)[
        0
    ].to_pylist():
        bronze_as_of = {
            table: run_sql(f"FROM {table} WHERE ingestion_date <= '{as_of}'", folder)
            for table in ("bronze_prices", "bronze_universe")
        }
        daily_signals = run_reference_query("daily_signals", **bronze_as_of)
        replays.append(
            daily_signals.append_column(
                "as_of", pa.repeat(as_of, daily_signals.num_rows)
            )
        )
    expected = run_sql(
        """SELECT as_of, symbol, run_date, r.ret_1d, r.z_ret_1d, r.rvol_60, r.event_flag_count,
                  r.interestingness_score, signal_rank, f.interestingness_score AS final_score
           FROM r LEFT JOIN f USING (symbol, run_date)""",
        r=pa.concat_tables(replays),
        f=run_reference_query("signal_backfill", folder),
    )
    assert_same_rows(studies.point_in_time_signals(spark, folder), expected)


def test_lookback_sweep_matches_backfill_per_setting(spark, folder):
    baseline = run_reference_query("signal_backfill", folder)
    summaries = []
    for short, long in product((20, 60, 120), (126, 252)):
        backfill_sql = sql.build_statement("signal_backfill").replace(
            "BETWEEN 59 ", f"BETWEEN {short - 1} "
        )
        trial = run_sql(
            backfill_sql.replace("BETWEEN 251 ", f"BETWEEN {long - 1} "), folder
        )
        summary_sql = f"""
            SELECT {short} AS short_lookback, {long} AS long_lookback,
                   count(*) FILTER (t.flag_large_move) AS n_large_move,
                   count(*) FILTER (t.flag_high_rvol) AS n_high_rvol,
                   count(*) FILTER (t.flag_52w_high) AS n_confirmed_high,
                   count(*) FILTER (t.flag_52w_low) AS n_confirmed_low,
                   count(*) FILTER (t.passed) AS n_passed,
                   count(*) FILTER (t.passed AND d.passed) AS n_shared,
                   avg(t.interestingness_score) AS mean_score
            FROM t JOIN d USING (symbol, run_date)"""
        summaries.append(run_sql(summary_sql, t=trial, d=baseline))
    assert_same_rows(studies.lookback_sweep(spark, folder), pa.concat_tables(summaries))


def test_cooldown_matches_sequential_scan_of_candidates(spark, folder):
    ranked = run_sql(
        "FROM r WHERE passed ORDER BY run_date, signal_rank",
        r=run_reference_query("ranked_signals", folder),
    )
    candidates = {
        date: list(rows)
        for date, rows in groupby(ranked.to_pylist(), lambda row: row["run_date"])
    }
    featured_by_day, expected = [], []
    for date in sorted(
        run_reference_query("available_dates", folder)["date"].to_pylist()
    ):
        cooldown_symbols = {
            row["symbol"] for featured in featured_by_day[-5:] for row in featured
        }
        featured_by_day.append(
            [
                row
                for row in candidates.get(date, [])
                if row["symbol"] not in cooldown_symbols
            ][:10]
        )
        expected += [
            row | {"feature_rank": rank}
            for rank, row in enumerate(featured_by_day[-1], start=1)
        ]
    actual = studies.alert_cooldown(spark, folder).toArrow()
    assert_same_rows(actual, pa.Table.from_pylist(expected, actual.schema))


def test_spillover_matches_linear_system_solution(spark, folder):
    links = run_reference_query("co_mention_links", folder).to_pylist()
    scores = {
        row["symbol"]: row["interestingness_score"]
        for row in run_reference_query("daily_signals", folder).to_pylist()
    }
    symbols = sorted(scores.keys() | {link["symbol"] for link in links})
    weights = np.zeros((len(symbols), len(symbols)))
    for link in links:
        weights[symbols.index(link["symbol"]), symbols.index(link["neighbour"])] = link[
            "n_shared"
        ]
    n_neighbours = np.count_nonzero(weights, axis=1)
    weights += np.diag(n_neighbours == 0)
    own_scores = np.array([scores.get(symbol, 0.0) for symbol in symbols])
    coefficients = np.eye(len(symbols)) - 0.85 * weights / weights.sum(
        axis=1, keepdims=True
    )
    expected = {
        "symbol": symbols,
        "own_score": own_scores,
        "n_neighbours": n_neighbours,
    }
    expected["exposure"] = np.linalg.solve(coefficients, 0.15 * own_scores)
    assert_same_rows(
        news.anomaly_spillover(spark, folder), pa.table(expected), tolerance=1e-6
    )


def test_story_stream_emits_one_source_version_per_story(spark, folder):
    versions = run_sql(
        """SELECT symbol, coalesce('url:' || nullif(url, ''), 'id:' || article_id) AS story_key,
                  company_name, sector, article_id, title, sentiment
           FROM a JOIN u USING (symbol)""",
        a=run_reference_query("scored_archive", folder),
        u=run_reference_query("silver_universe", folder),
    )
    valid_rows = {tuple(row.values()) for row in versions.to_pylist()}
    actual = [tuple(row) for row in streams.stream_new_stories(spark, folder).collect()]
    assert sorted(row[:2] for row in actual) == sorted({row[:2] for row in valid_rows})
    assert set(actual) <= valid_rows


def test_approx_quantiles_are_within_rank_error(spark, folder):
    groups = run_sql(
        """SELECT sector, date_trunc('month', run_date)::DATE, metric, list(value ORDER BY value)
           FROM (SELECT *, unnest(['score', 'abs_z', 'rvol']) AS metric,
                        unnest([interestingness_score, abs(z_ret_1d), rvol_60]) AS value
                 FROM s JOIN u USING (symbol))
           WHERE value IS NOT NULL GROUP BY ALL""",
        s=run_reference_query("signal_backfill", folder),
        u=run_reference_query("symbol_sectors", folder),
    )
    values_by_key = {
        tuple(key): values
        for *key, values in (row.values() for row in groups.to_pylist())
    }
    estimates = studies.approx_score_quantiles(spark, folder).collect()
    assert sorted(row[:3] for row in estimates) == sorted(values_by_key)
    for row in estimates:
        values = values_by_key[row[:3]]
        assert row.n_values == len(values)
        rank_tolerance = 0.001 * len(values) + 1
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            epsilon = 1e-9 * (1 + abs(estimate))
            min_rank = bisect_left(values, estimate - epsilon) + 1
            max_rank = bisect_right(values, estimate + epsilon)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(values)
                <= max_rank + rank_tolerance
            )


def test_approx_distinct_stories_are_close_to_exact_counts(spark, folder):
    exact = run_sql(
        """WITH seen AS (
               SELECT DISTINCT coalesce(sector, 'Unknown') AS sector,
                      fetched_at::DATE AS fetch_date, url
               FROM news_articles LEFT JOIN u USING (symbol) WHERE url <> '')
           SELECT d.sector, d.fetch_date,
                  count(DISTINCT url) FILTER (s.fetch_date = d.fetch_date) AS in_day,
                  count(DISTINCT url) AS in_period
           FROM (SELECT DISTINCT sector, fetch_date FROM seen) d
           JOIN seen s ON s.sector = d.sector
                      AND s.fetch_date BETWEEN d.fetch_date - 29 AND d.fetch_date
           GROUP BY ALL""",
        folder,
        u=run_reference_query("symbol_sectors", folder),
    )
    counts = {
        (sector, date): tuple(values)
        for sector, date, *values in (row.values() for row in exact.to_pylist())
    }
    estimates = {
        row[:2]: row[2:]
        for row in news.approx_distinct_stories(spark, folder).collect()
    }
    assert estimates.keys() == counts.keys()
    assert all(
        estimates[key] == pytest.approx(counts[key], rel=0.05, abs=2) for key in counts
    )
