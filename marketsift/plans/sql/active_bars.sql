-- uses: silver_price_daily, silver_universe
SELECT * FROM silver_price_daily SEMI JOIN silver_universe USING (symbol)
