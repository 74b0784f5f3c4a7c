-- uses: signal_backfill, silver_news
SELECT s.symbol, run_date, interestingness_score, count(article_id) AS n_stories,
       count(*) FILTER (sentiment > 0) AS n_positive, count(*) FILTER (sentiment < 0) AS n_negative,
       if(n_stories = 0, 'no_news', ['negative', 'mixed', 'positive'][sign(n_positive - n_negative) + 2]) AS skew,
       first(article_id ORDER BY published_ts DESC, abs(sentiment) DESC, article_id) AS lead_article_id,
       first(title ORDER BY published_ts DESC, abs(sentiment) DESC, article_id) AS lead_title
FROM signal_backfill s
LEFT JOIN silver_news n ON n.symbol = s.symbol AND news_date BETWEEN run_date - 3 AND run_date
WHERE passed
GROUP BY s.symbol, run_date, interestingness_score
