-- uses: silver_universe
SELECT symbol, u.company_name, u.sector, u.sub_sector,
       min(ingestion_date) AS first_seen, max(ingestion_date) AS last_seen,
       count(DISTINCT ingestion_date)::INT AS n_snapshots,
       max(ingestion_date) = (SELECT max(ingestion_date) FROM bronze_universe) AS is_current
FROM silver_universe u JOIN bronze_universe USING (symbol)
GROUP BY symbol, u.company_name, u.sector, u.sub_sector
