-- uses: ranked_signals
WITH asked AS (
    SELECT request_id, run_date AS typed_date, symbol,
           CASE WHEN coalesce(run_date, '') = '' THEN (SELECT max(date) FROM bronze_prices)
                WHEN regexp_full_match(run_date, '(?s)\d{4}-\d\d-\d\d([ T].+)?')
                THEN try_cast(left(run_date, 10) AS DATE) END AS day,
           CASE WHEN NOT isnan(min_score) THEN min_score ELSE 2 END AS threshold
    FROM screen_requests
), compared AS (
    SELECT request_id, typed_date, day, s.symbol, signal_rank, interestingness_score,
           round(interestingness_score, 6) >= threshold AS passes,
           passes AND signal_rank <= 50 AND coalesce(s.symbol = a.symbol, signal_rank = 1) AS is_pick
    FROM asked a LEFT JOIN ranked_signals s ON s.run_date = a.day
)
SELECT request_id, coalesce(day::VARCHAR, typed_date) AS run_date_text,
       CASE WHEN day IS NULL THEN 'bad_date'
            WHEN count(symbol) = 0 THEN 'no_signals'
            WHEN NOT bool_or(passes) THEN 'empty_screen'
            WHEN NOT bool_or(is_pick) THEN 'not_on_screen'
            ELSE 'ok' END AS status,
       CASE WHEN day IS NOT NULL THEN count(*) FILTER (passes) END AS n_passed,
       max(symbol) FILTER (is_pick) AS picked_symbol,
       max(signal_rank) FILTER (is_pick) AS signal_rank,
       max(interestingness_score) FILTER (is_pick) AS interestingness_score
FROM compared
GROUP BY request_id, typed_date, day
