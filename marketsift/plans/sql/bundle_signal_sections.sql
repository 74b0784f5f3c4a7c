-- uses: signals_with_events
SELECT symbol, run_date, array_to_string([
    'PRICE & SIGNAL CONTEXT',
    repeat('-', 22),
    'Symbol: ' || symbol,
    'Run date (trading day): ' || run_date,
    coalesce(format('1-day return: {:+.4f} ({:+.2f}%)', ret_1d, ret_1d * 100), '1-day return: n/a'),
    coalesce(format('1-day z-score (vs 60D closes): {:.2f}', z_ret_1d), '1-day z-score: n/a'),
    coalesce(format('Relative volume (vs 60D median): {:.2f}x', rvol_60), 'Relative volume: n/a'),
    'Technical flags:' || CASE WHEN len(events) = 0 THEN ' none of the tracked events triggered.' ELSE '' END
] || [
    '  - ' || upper(e[1]) || replace(replace(e[2:], ' up ', ' UP '), ' down ', ' DOWN ') FOR e IN events
], chr(10)) AS section_text
FROM signals_with_events
