-- uses: silver_news
WITH days AS (
    SELECT symbol, unnest(generate_series(min(news_date), max(news_date), INTERVAL 1 DAY))::DATE AS news_date
    FROM silver_news
    GROUP BY symbol
), counts AS (
    SELECT symbol, news_date, count(article_id) AS n_stories
    FROM days LEFT JOIN silver_news USING (symbol, news_date)
    GROUP BY ALL
)
SELECT *, count(*) OVER span::INT AS n_baseline_days,
       avg(n_stories) OVER span AS baseline_mean,
       stddev_pop(n_stories) OVER span AS baseline_std,
       (n_stories - baseline_mean) / nullif(baseline_std, 0) AS intensity_z,
       (round(intensity_z, 6) >= 2) IS TRUE AS flag_news_spike
FROM counts
WINDOW span AS (PARTITION BY symbol ORDER BY news_date ROWS BETWEEN 59 PRECEDING AND 1 PRECEDING)
QUALIFY n_stories > 0
