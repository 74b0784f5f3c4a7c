"""DataFrame-to-DataFrame transformations.

All operators share one cardinality assumption: the number of symbols is unbounded and raw rows can
be arbitrarily skewed towards one symbol, but the number of dates is small. Once bars are
deduplicated by symbol and date, a symbol's history and a list of dates are small, while a single
date or sector can still have many rows.
"""
