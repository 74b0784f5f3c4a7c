-- The standard sentiment phrases.
SELECT 1 AS polarity, unnest([
    'beat estimates', 'beats estimates', 'beat earnings', 'beats earnings',
    'raises guidance', 'raise guidance', 'upgraded', 'upgrade', 'record', 'strong',
    'surge', 'rally', 'buy rating', 'overweight', 'positive']) AS phrase
UNION ALL
SELECT -1, unnest([
    'misses estimates', 'missed estimates', 'miss earnings', 'missed earnings',
    'cuts guidance', 'cut guidance', 'downgraded', 'downgrade', 'lawsuit', 'probe',
    'investigation', 'weak', 'slump', 'plunge', 'sell rating', 'underweight', 'negative'])
