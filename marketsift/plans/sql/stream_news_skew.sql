-- uses: news_skew, notable_headlines, current_news_responses
SELECT symbol, response_id, n_articles, n_positive, n_negative, n_neutral, skew, headlines
FROM news_skew
LEFT JOIN current_news_responses USING (symbol)
LEFT JOIN (
    SELECT symbol, string_agg(headline, '; ' ORDER BY headline_rank) AS headlines
    FROM notable_headlines
    GROUP BY symbol
) USING (symbol)
