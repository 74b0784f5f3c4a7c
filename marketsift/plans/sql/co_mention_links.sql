-- uses: co_mentioned_symbols
SELECT symbol_a AS symbol, symbol_b AS neighbour, n_shared FROM co_mentioned_symbols
UNION ALL
SELECT symbol_b, symbol_a, n_shared FROM co_mentioned_symbols
