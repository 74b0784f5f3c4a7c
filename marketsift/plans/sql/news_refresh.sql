-- uses: scored_versions
WITH versions AS (
    SELECT *, coalesce('url:' || nullif(url, ''), 'id:' || article_id,
                       'response:' || response_id || ':' || pos) AS story_key
    FROM scored_versions
)
SELECT symbol, story_key, coalesce(title, '') AS title, coalesce(site, source) AS site, sentiment,
       published_ts, min(fetched_at) OVER story AS first_fetched_at,
       make_timestamp(epoch_us(coalesce(published_ts, first_fetched_at)))::DATE AS news_date,
       count(*) OVER story AS n_versions, count(response_id) OVER story AS n_new_versions
FROM versions
WINDOW story AS (PARTITION BY symbol, story_key)
QUALIFY row_number() OVER (
    story ORDER BY fetched_at DESC, response_id DESC NULLS LAST, article_id DESC, pos DESC) = 1
