-- uses: price_verdicts
WITH accepted AS (
    SELECT symbol, ingestion_date, bars, flatten([json_keys(b) FOR b IN bars]) AS present
    FROM price_verdicts
    WHERE reason IS NULL
), each_bar AS (
    SELECT symbol, ingestion_date, unnest(bars) AS bar,
           CASE WHEN list_contains(present, 'adj_close') THEN 'adj_close'
                WHEN list_contains(present, 'adjClose') THEN 'adjClose'
                ELSE 'close' END AS adjusted_key
    FROM accepted
), numbers AS (
    SELECT *, [CASE WHEN isfinite(try_cast(bar ->> k AS DOUBLE)) THEN try_cast(bar ->> k AS DOUBLE) END
               FOR k IN ['open', 'high', 'low', 'close', adjusted_key, 'volume']] AS n
    FROM each_bar
)
SELECT symbol, left(bar ->> 'date', 10)::DATE AS date,
       n[1] AS open, n[2] AS high, n[3] AS low, n[4] AS close, n[5] AS adj_close,
       CASE WHEN regexp_full_match(bar ->> 'volume', '-?\d+') THEN try_cast(bar ->> 'volume' AS BIGINT)
            ELSE try_cast(trunc(n[6]) AS BIGINT) END AS volume,
       ingestion_date
FROM numbers
