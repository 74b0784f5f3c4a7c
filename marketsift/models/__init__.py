"""Models trained on market data. Fitting is distributed; only parameters are collected."""

SEED = 7
