SELECT ingestion_date, page_no, json_extract(body, '$[*]') AS members
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM member_payloads)
WHERE error IS NULL AND json_type(body) = 'ARRAY' AND list_distinct(json_type(body, '$[*]')) = ['OBJECT']
QUALIFY row_number() OVER (
    PARTITION BY ingestion_date, page_no ORDER BY fetched_at DESC, response_id DESC) = 1
