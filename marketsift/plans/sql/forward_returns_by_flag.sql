-- uses: signal_backfill, active_bars
WITH events AS (
    UNPIVOT (SELECT symbol, run_date, true AS all_bars, COLUMNS('^flag_') FROM signal_backfill)
    ON COLUMNS(* EXCLUDE (symbol, run_date)) INTO NAME event_name VALUE applies
), later AS (
    SELECT symbol, date AS run_date, close,
           [lead(close, 1) OVER history, lead(close, 5) OVER history, lead(close, 20) OVER history] AS closes
    FROM active_bars
    WINDOW history AS (PARTITION BY symbol ORDER BY date)
), outcomes AS (
    SELECT event_name, horizon,
           CASE WHEN applies AND close > 0 AND later_close > 0 THEN later_close / close - 1 END AS move
    FROM events
    JOIN (SELECT *, unnest([1, 5, 20]) AS horizon, unnest(closes) AS later_close FROM later) USING (symbol, run_date)
)
SELECT event_name, horizon, count(move) AS n_events, count(*) FILTER (move > 0) AS n_up,
       avg(move) AS mean_return, median(move) AS median_return
FROM outcomes
GROUP BY ALL
