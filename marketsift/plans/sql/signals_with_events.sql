-- uses: daily_signals
SELECT *, [e FOR e IN [
    CASE WHEN is_52w_high THEN 'reached a new 52-week high' END,
    CASE WHEN is_52w_low THEN 'hit a new 52-week low' END,
    CASE WHEN flag_200d_cross_up THEN 'crossed up through its 200-day moving average' END,
    CASE WHEN flag_200d_cross_down THEN 'crossed down through its 200-day moving average' END
] IF e IS NOT NULL] AS events
FROM daily_signals
