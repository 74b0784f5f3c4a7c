SELECT symbol, response_id
FROM news_payloads
WHERE error IS NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, response_id DESC) = 1
