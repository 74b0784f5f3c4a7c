-- uses: current_members
WITH latest AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body
    FROM price_payloads
    QUALIFY row_number() OVER (
        PARTITION BY symbol, ingestion_date ORDER BY fetched_at DESC, response_id DESC) = 1
), requests AS (
    SELECT symbol, unnest((SELECT list(DISTINCT ingestion_date) FROM price_payloads)) AS ingestion_date
    FROM current_members
), unwrapped AS (
    SELECT *, CASE WHEN json_type(body) = 'OBJECT' THEN body -> 'historical' ELSE body END AS content
    FROM requests LEFT JOIN latest USING (symbol, ingestion_date)
), listed AS (
    SELECT *, json_extract(content, '$[*]') AS bars,
           [k FOR k IN ['date', 'open', 'high', 'low', 'close', 'volume']
              IF NOT list_contains(flatten(json_keys(content, '$[*]')), k)] AS missing,
           [d FOR d IN json_extract_string(content, '$[*].date')
              IF d IS NOT NULL AND (NOT regexp_full_match(d, '(?s)\d{4}-\d\d-\d\d([ T].+)?')
                                    OR try_cast(left(d, 10) AS DATE) IS NULL)] AS bad_dates
    FROM unwrapped
)
SELECT symbol, ingestion_date, response_id, bars, missing,
       CASE WHEN response_id IS NULL THEN 'no_response'
            WHEN error IS NOT NULL THEN 'fetch_error'
            WHEN body IS NULL THEN 'bad_json'
            WHEN content IS NULL OR json_type(content) = 'NULL' THEN 'no_bars'
            WHEN json_type(content) <> 'ARRAY' THEN 'bad_shape'
            WHEN len(bars) = 0 THEN 'no_bars'
            WHEN list_distinct(json_type(content, '$[*]')) <> ['OBJECT'] THEN 'bad_shape'
            WHEN len(missing) > 0 THEN 'missing_columns'
            WHEN len(bad_dates) > 0 THEN 'bad_date'
       END AS reason
FROM listed
