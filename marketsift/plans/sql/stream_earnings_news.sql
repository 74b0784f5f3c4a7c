-- uses: scored_archive
SELECT DISTINCT symbol, announced_at, article_id, published_ts,
       if(published_ts < announced_at, 'before', 'after') AS phase, sentiment
FROM earnings_reports JOIN scored_archive USING (symbol)
WHERE epoch_us(published_ts) - epoch_us(announced_at) BETWEEN -24 * 3600e6 AND 48 * 3600e6
