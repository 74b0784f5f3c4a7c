-- uses: price_sentences, signals_with_events, stream_news_skew
SELECT symbol, run_date, concat_ws(
    chr(10) || chr(10),
    sentence,
    CASE WHEN n_articles > 0
         THEN format('News flow over the last few days was **{}** ({} positive, {} negative, {} neutral {}).',
                     skew, n_positive, n_negative, n_neutral, if(n_articles = 1, 'headline', 'headlines'))
              || coalesce(' Notable themes include: ' || headlines || '.', '')
         ELSE 'No recent headlines were available in the last few days.' END,
    CASE WHEN len(events) > 0
         THEN array_to_string(['**Key technical context:**'] || ['- ' || upper(e[1]) || e[2:] FOR e IN events], chr(10))
    END) AS summary
FROM price_sentences
JOIN signals_with_events USING (symbol, run_date)
LEFT JOIN stream_news_skew USING (symbol)
