-- uses: decode_news
WITH articles AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY pos) AS article_no,
           regexp_split_to_array(
               CASE WHEN length(text) > 1000 THEN left(text, 1000) || '…' ELSE nullif(text, '') END,
               '\r\n|[\n\r\v\f\x{1C}-\x{1E}\x{85}\x{2028}\x{2029}]') AS pieces
    FROM decode_news
)
SELECT symbol, count(*)::INT AS n_articles, string_agg(concat_ws(
    chr(10),
    'Article ' || article_no || ':',
    '  Title    : ' || coalesce(title, 'Untitled'),
    '  Source   : ' || nullif(coalesce(site, source), ''),
    '  Published: ' || nullif(coalesce(publisheddate, published_at), ''),
    '  URL      : ' || nullif(url, ''),
    CASE WHEN text <> '' THEN array_to_string(
        ['  Snippet  :'] || ['    ' || piece FOR piece IN if(pieces[-1] = '', pieces[:-2], pieces)], chr(10))
    END), chr(10) || chr(10) ORDER BY pos) AS section_text
FROM articles
GROUP BY symbol
