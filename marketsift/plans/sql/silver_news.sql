-- uses: scored_archive
SELECT article_id, symbol, nullif(a.url, '') AS url, coalesce(title, '') AS title,
       coalesce(site, source) AS site, sentiment, published_ts,
       min(fetched_at) OVER story AS first_fetched_at,
       make_timestamp(epoch_us(coalesce(published_ts, first_fetched_at)))::DATE AS news_date,
       count(*) OVER story AS n_versions
FROM scored_archive a
WINDOW story AS (
    PARTITION BY symbol, nullif(a.url, ''), CASE WHEN coalesce(a.url, '') = '' THEN article_id END)
QUALIFY row_number() OVER (story ORDER BY fetched_at DESC, article_id DESC) = 1
