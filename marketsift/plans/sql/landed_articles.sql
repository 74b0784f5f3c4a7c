WITH bodies AS (
    SELECT DISTINCT symbol, response_id, fetched_at,
           CASE WHEN json_valid(payload) THEN payload::JSON END AS body
    FROM news_payloads
    WHERE error IS NULL
), lists AS (
    SELECT *, json_extract(
        CASE WHEN json_type(body) = 'OBJECT' THEN body -> 'items' ELSE body END, '$[*]') AS elements
    FROM bodies
)
SELECT symbol, pos::INT AS pos, a ->> 'title' AS title, a ->> 'text' AS text, a ->> 'url' AS url,
       a ->> 'publishedDate' AS publisheddate, a ->> 'published_at' AS published_at,
       a ->> 'site' AS site, a ->> 'source' AS source, response_id, fetched_at
FROM (SELECT symbol, response_id, fetched_at, unnest(elements) AS a,
             generate_subscripts(elements, 1) - 1 AS pos
      FROM lists)
WHERE json_type(a) = 'OBJECT'
