-- uses: bronze_compaction
SELECT symbol, date, restated_on, field_name, old_value, new_value,
       (new_value - old_value) / nullif(abs(old_value), 0) AS relative_change,
       (restated_on - date)::INT AS age_days
FROM (
    SELECT n.symbol, n.date, n.known_from AS restated_on,
           unnest(['open', 'high', 'low', 'close', 'adj_close', 'volume']) AS field_name,
           unnest([o.open, o.high, o.low, o.close, o.adj_close, o.volume]) AS old_value,
           unnest([n.open, n.high, n.low, n.close, n.adj_close, n.volume]) AS new_value
    FROM bronze_compaction n
    JOIN bronze_compaction o ON (o.symbol, o.date, o.version_no + 1) = (n.symbol, n.date, n.version_no)
)
WHERE old_value IS DISTINCT FROM new_value
