-- uses: signal_backfill
SELECT *, row_number() OVER (
    PARTITION BY run_date ORDER BY round(interestingness_score, 6) DESC, symbol)::INT AS signal_rank
FROM signal_backfill
