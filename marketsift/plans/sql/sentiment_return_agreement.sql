-- uses: signal_backfill, silver_news
WITH matched AS (
    SELECT coalesce(nullif(site, ''), 'unknown') AS site, sentiment, ret_1d
    FROM silver_news n
    LEFT JOIN signal_backfill s ON s.symbol = n.symbol AND run_date BETWEEN news_date AND news_date + 4
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY run_date) = 1
)
SELECT site, count(*) AS n_stories, count(ret_1d) AS n_matched,
       count(*) FILTER (sentiment * ret_1d > 0) AS n_agree,
       count(*) FILTER (sentiment * ret_1d < 0) AS n_disagree,
       CASE WHEN count(DISTINCT ret_1d) > 1 AND count(DISTINCT sentiment) FILTER (ret_1d IS NOT NULL) > 1
            THEN corr(sentiment, ret_1d) END AS correlation
FROM matched
GROUP BY site
