-- uses: usable_member_pages
SELECT ingestion_date, page_no, response_id, error, payload
FROM member_payloads ANTI JOIN usable_member_pages USING (ingestion_date, page_no)
QUALIFY row_number() OVER (
    PARTITION BY ingestion_date, page_no ORDER BY fetched_at DESC, response_id DESC) = 1
