-- uses: daily_listings
WITH days AS (
    SELECT ingestion_date, row_number() OVER (ORDER BY ingestion_date) AS day_no
    FROM (SELECT DISTINCT ingestion_date FROM bronze_universe)
), islands AS (
    SELECT *, day_no - row_number() OVER (
        PARTITION BY symbol, company_name, sector, sub_sector ORDER BY day_no) AS island
    FROM daily_listings JOIN days USING (ingestion_date)
), periods AS (
    SELECT symbol, company_name, sector, sub_sector, min(ingestion_date) AS valid_from,
           min(day_no) AS first_no, max(day_no) AS last_no
    FROM islands
    GROUP BY symbol, company_name, sector, sub_sector, island
)
SELECT symbol, valid_from, days.ingestion_date AS valid_to, company_name, sector, sub_sector,
       CASE WHEN lag(last_no) OVER w IS NULL THEN 'first_seen'
            WHEN lag(last_no) OVER w = first_no - 1 THEN 'changed'
            ELSE 'rejoined' END AS opened_by,
       CASE WHEN lead(first_no) OVER w = last_no + 1 THEN 'changed'
            WHEN days.ingestion_date IS NOT NULL THEN 'left' END AS closed_by
FROM periods LEFT JOIN days ON day_no = last_no + 1
WINDOW w AS (PARTITION BY symbol ORDER BY valid_from)
