SELECT symbol, name AS company_name, sector, subsector AS sub_sector, true AS is_active
FROM bronze_universe
WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY ingestion_date DESC, name DESC, sector DESC, subsector DESC) = 1
