-- uses: silver_universe
SELECT symbol,
       coalesce(nullif(sector, ''), 'Unknown') AS sector,
       coalesce(nullif(sub_sector, ''), 'Unknown') AS sub_sector
FROM silver_universe
