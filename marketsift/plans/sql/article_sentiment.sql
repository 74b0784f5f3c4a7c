-- uses: scored_archive
SELECT article_id, symbol, sentiment, ['negative', 'neutral', 'positive'][sign(sentiment) + 2] AS sentiment_label
FROM scored_archive
