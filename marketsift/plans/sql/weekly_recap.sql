-- uses: signals_with_closes, silver_news
WITH weeks AS (
    SELECT date_trunc('week', run_date)::DATE AS week_start, symbol, sum(interestingness_score) AS week_score,
           count(*)::INT AS n_bars, count(*) FILTER (passed)::INT AS n_passed,
           last(close ORDER BY run_date) / nullif(first(close_d2 ORDER BY run_date), 0) - 1 AS week_return
    FROM signals_with_closes
    GROUP BY ALL
), news AS (
    SELECT date_trunc('week', news_date)::DATE AS week_start, symbol, count(*) AS n_stories,
           count(*) FILTER (sentiment > 0) - count(*) FILTER (sentiment < 0) AS net_tone
    FROM silver_news
    GROUP BY ALL
)
SELECT week_start, symbol,
       row_number() OVER (PARTITION BY week_start ORDER BY round(week_score, 6) DESC, symbol)::INT AS week_rank,
       week_score, n_bars, n_passed, week_return,
       coalesce(n_stories, 0) AS n_stories, coalesce(net_tone, 0) AS net_tone
FROM weeks LEFT JOIN news USING (week_start, symbol)
QUALIFY week_rank <= 10
