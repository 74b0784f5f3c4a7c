-- uses: ranked_signals, silver_news
WITH listed AS (
    SELECT *, [e FOR e IN [
        CASE WHEN is_52w_high THEN 'reached a new 52-week high' END,
        CASE WHEN is_52w_low THEN 'hit a new 52-week low' END,
        CASE WHEN flag_200d_cross_up THEN 'crossed up through its 200-day moving average' END,
        CASE WHEN flag_200d_cross_down THEN 'crossed down through its 200-day moving average' END
    ] IF e IS NOT NULL] AS events
    FROM ranked_signals
    WHERE passed AND signal_rank <= 50
), articles AS (
    SELECT run_date, a.*, story.sentiment, story.published_ts,
           row_number() OVER (
               PARTITION BY a.symbol, run_date ORDER BY published_ts DESC NULLS LAST, article_id) AS article_no,
           regexp_split_to_array(
               CASE WHEN length(text) > 1000 THEN left(text, 1000) || '…' ELSE nullif(text, '') END,
               '\r\n|[\n\r\v\f\x{1C}-\x{1E}\x{85}\x{2028}\x{2029}]') AS pieces
    FROM listed
    JOIN silver_news story ON story.symbol = listed.symbol AND news_date BETWEEN run_date - 3 AND run_date
    JOIN (SELECT DISTINCT * FROM news_articles) a USING (article_id)
    QUALIFY article_no <= 50
), news AS (
    SELECT symbol, run_date, count(*)::INT AS n_articles,
           count(*) FILTER (sentiment > 0) AS n_positive,
           count(*) FILTER (sentiment < 0) AS n_negative,
           count(*) FILTER (sentiment = 0) AS n_neutral,
           string_agg(regexp_replace(title, '[\t-\r\x{85}\p{Z}.–—-]+$', ''), '; ' ORDER BY headline_rank)
               FILTER (headline_rank <= 3 AND title <> '') AS headlines,
           string_agg(concat_ws(
               chr(10),
               'Article ' || article_no || ':',
               '  Title    : ' || coalesce(title, 'Untitled'),
               '  Source   : ' || nullif(coalesce(site, source), ''),
               '  Published: ' || nullif(coalesce(publisheddate, published_at), ''),
               '  URL      : ' || nullif(url, ''),
               CASE WHEN text <> '' THEN array_to_string(
                   ['  Snippet  :'] || ['    ' || piece FOR piece IN if(pieces[-1] = '', pieces[:-2], pieces)], chr(10))
               END), chr(10) || chr(10) ORDER BY article_no) AS blocks
    FROM (SELECT *, row_number() OVER (
              PARTITION BY symbol, run_date
              ORDER BY published_ts DESC NULLS LAST, abs(sentiment) DESC, article_no) AS headline_rank
          FROM articles)
    GROUP BY symbol, run_date
)
SELECT run_date, symbol, signal_rank, coalesce(news.n_articles, 0) AS n_articles,
       concat_ws(
           chr(10) || chr(10),
           format('On **{}**, **{}** moved **{} ({}σ)** on **{}×** its 60-day median volume{}.',
                  run_date, symbol,
                  coalesce(format('{:+.2f}%', ret_1d * 100), 'n/a'),
                  coalesce(format('{:.2f}', z_ret_1d), 'n/a'),
                  coalesce(format('{:.1f}', rvol_60), 'n/a'),
                  CASE WHEN len(events) = 0 THEN '' ELSE ' and ' || array_to_string(events, '; ') END),
           CASE WHEN news.n_articles > 0
                THEN format('News flow over the last few days was **{}** ({} positive, {} negative, {} neutral {}).',
                            ['negative', 'mixed', 'positive'][sign(n_positive - n_negative) + 2],
                            n_positive, n_negative, n_neutral, if(news.n_articles = 1, 'headline', 'headlines'))
                     || coalesce(' Notable themes include: ' || headlines || '.', '')
                ELSE 'No recent headlines were available in the last few days.' END,
           CASE WHEN len(events) > 0
                THEN array_to_string(['**Key technical context:**'] || ['- ' || upper(e[1]) || e[2:] FOR e IN events], chr(10))
           END) AS summary,
       symbol || '_' || run_date || '_news_prompt.txt' AS file_name,
       concat_ws(
           chr(10),
           'Explain the move below.',
           '', repeat('=', 80), '',
           'PRICE & SIGNAL CONTEXT', repeat('-', 22),
           'Symbol: ' || symbol,
           'Run date (trading day): ' || run_date,
           coalesce(format('1-day return: {:+.4f} ({:+.2f}%)', ret_1d, ret_1d * 100), '1-day return: n/a'),
           coalesce(format('1-day z-score (vs 60D closes): {:.2f}', z_ret_1d), '1-day z-score: n/a'),
           coalesce(format('Relative volume (vs 60D median): {:.2f}x', rvol_60), 'Relative volume: n/a'),
           CASE WHEN len(events) = 0 THEN 'Technical flags: none of the tracked events triggered.'
                ELSE array_to_string(['Technical flags:'] || [
                    '  - ' || upper(e[1]) || replace(replace(e[2:], ' up ', ' UP '), ' down ', ' DOWN ') FOR e IN events
                ], chr(10)) END,
           '', repeat('=', 80), '',
           'NEWS ARTICLES (LAST FEW DAYS)', repeat('-', 29),
           coalesce(blocks || chr(10) || chr(10) || 'Name the main themes.', 'No news was found.'),
           '', repeat('=', 80), '',
           'Write the summary now.') AS bundle
FROM listed LEFT JOIN news USING (symbol, run_date)
