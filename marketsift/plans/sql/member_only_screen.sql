-- uses: signal_backfill, daily_listings
SELECT run_date, s.symbol,
       row_number() OVER (
           PARTITION BY run_date ORDER BY round(interestingness_score, 6) DESC, s.symbol)::INT AS member_rank,
       interestingness_score, d.ingestion_date AS snapshot_date, company_name, sector
FROM signal_backfill s
ASOF JOIN (SELECT DISTINCT ingestion_date FROM bronze_universe) d ON s.run_date >= d.ingestion_date
JOIN daily_listings l ON l.symbol = s.symbol AND l.ingestion_date = d.ingestion_date
WHERE passed
QUALIFY member_rank <= 50
