-- uses: price_verdicts
SELECT symbol, ingestion_date, response_id, reason,
       CASE WHEN reason = 'missing_columns' THEN array_to_string(missing, ',') END AS missing_keys
FROM price_verdicts
WHERE reason IS NOT NULL
