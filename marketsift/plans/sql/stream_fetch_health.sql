SELECT to_timestamp(floor(epoch_us(fetched_at) / 60e6) * 60) AS minute_start,
       count(*) FILTER (feed = 'member') AS n_member_calls,
       count(*) FILTER (feed = 'price') AS n_price_calls,
       count(*) FILTER (feed = 'news') AS n_news_calls,
       count(error) AS n_errors, count(*) / 750 AS quota_share
FROM (
    SELECT 'member' AS feed, fetched_at, error FROM member_payloads
    UNION ALL SELECT 'price', fetched_at, error FROM price_payloads
    UNION ALL SELECT 'news', fetched_at, error FROM news_payloads
)
GROUP BY minute_start
