-- uses: signal_backfill
WITH RECURSIVE passes(symbol, pass_no, kept) AS (
    SELECT symbol, 0, list(ret_1d) FROM signal_backfill WHERE ret_1d IS NOT NULL GROUP BY symbol
    UNION ALL
    SELECT symbol, pass_no + 1, [r FOR r IN kept IF abs(r - centre) - 3 * spread <= 1e-12] AS inliers
    FROM (SELECT *, list_avg(kept) AS centre, list_stddev_pop(kept) AS spread FROM passes)
    WHERE len(inliers) < len(kept)
)
SELECT symbol, max(len(kept)) AS n_returns, max(len(kept)) - min(len(kept)) AS n_removed,
       max(pass_no) AS n_rounds, arg_max(list_avg(kept), pass_no) AS clean_mean,
       arg_max(list_stddev_pop(kept), pass_no) AS clean_std, arg_min(list_stddev_pop(kept), pass_no) AS raw_std
FROM passes
GROUP BY symbol
