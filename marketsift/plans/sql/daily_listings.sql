SELECT symbol, ingestion_date, name AS company_name, sector, subsector AS sub_sector
FROM bronze_universe
WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol, ingestion_date ORDER BY name DESC, sector DESC, subsector DESC) = 1
