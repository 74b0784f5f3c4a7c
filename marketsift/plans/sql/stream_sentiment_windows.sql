-- uses: scored_archive
WITH placed AS (
    SELECT symbol, sentiment,
           floor(epoch_us(coalesce(published_ts, fetched_at)) / 86400e6) - unnest([0, 1, 2]) AS first_day
    FROM scored_archive
)
SELECT symbol, to_timestamp(first_day * 86400) AS window_start, to_timestamp((first_day + 3) * 86400) AS window_end,
       count(*) AS n_articles,
       count(*) FILTER (sentiment > 0) AS n_positive, count(*) FILTER (sentiment < 0) AS n_negative,
       ['negative', 'mixed', 'positive'][sign(n_positive - n_negative) + 2] AS skew
FROM placed
GROUP BY symbol, first_day
