-- Valid trades, volume and share of all valid trades per ticker.  Reference for ticker_trade_counts.
WITH parts AS (
    SELECT *, time_new // 10000000000000 AS hh, (time_new // 100000000000) % 100 AS mi,
           (time_new // 1000000000) % 100 AS ss
    FROM ticks
),
valid AS (
    SELECT ticker, volume FROM parts
    WHERE time_new IS NOT NULL AND ticker IS NOT NULL AND volume IS NOT NULL AND price IS NOT NULL
      AND ticker <> '' AND volume >= 0 AND NOT isnan(price) AND price > 0
      AND time_new >= 0 AND hh < 24 AND mi < 60 AND ss < 60
)
SELECT ticker, count(*)::BIGINT AS trades, sum(volume)::BIGINT AS volume,
       count(*) / (SELECT count(*) FROM valid)::DOUBLE AS share
FROM valid GROUP BY ticker
