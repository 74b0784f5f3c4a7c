-- uses: scored_archive
WITH gaps AS (
    SELECT symbol, published_ts, sentiment,
           epoch_us(published_ts) - lag(epoch_us(published_ts)) OVER (PARTITION BY symbol ORDER BY published_ts) AS gap
    FROM scored_archive
    WHERE published_ts IS NOT NULL
), sessions AS (
    SELECT *, count(*) FILTER (gap >= 7200e6) OVER (PARTITION BY symbol ORDER BY published_ts) AS session_no
    FROM gaps
)
SELECT symbol, min(published_ts) AS burst_start, max(published_ts) AS burst_end,
       count(*) AS n_articles, sum(sentiment)::BIGINT AS sentiment_sum
FROM sessions
GROUP BY symbol, session_no
HAVING n_articles >= 3
