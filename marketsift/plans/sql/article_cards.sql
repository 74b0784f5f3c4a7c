-- uses: decode_news
SELECT symbol, pos,
       CASE WHEN url <> '' THEN '**[' || coalesce(title, 'Untitled') || '](' || url || ')**'
            ELSE '**' || coalesce(title, 'Untitled') || '**' END AS header,
       concat_ws(' · ', nullif(coalesce(publisheddate, published_at), ''), nullif(site, '')) AS meta,
       CASE WHEN length(text) > 400 THEN left(text, 400) || '…' ELSE coalesce(text, '') END AS snippet
FROM decode_news
