-- Valid ticks of the stored tick files, with the decoded UTC timestamp and
-- price rounded to four decimals.  DuckDB reference for load_tick_files.
WITH parts AS (
    SELECT trade_date, time_new, ticker, volume, price,
           time_new // 10000000000000 AS hh,
           (time_new // 100000000000) % 100 AS mi,
           (time_new // 1000000000) % 100 AS ss
    FROM ticks
)
SELECT trade_date,
       make_timestamp(epoch_us(trade_date::TIMESTAMP)
                      + (hh * 3600 + mi * 60 + ss) * 1000000
                      + (time_new % 1000000000) // 1000) AS ts,
       time_new, ticker, volume,
       round(price, 4)::DECIMAL(18,4) AS price
FROM parts
WHERE time_new IS NOT NULL AND ticker IS NOT NULL AND volume IS NOT NULL AND price IS NOT NULL
  AND ticker <> '' AND volume >= 0 AND NOT isnan(price) AND price > 0
  AND time_new >= 0 AND hh < 24 AND mi < 60 AND ss < 60
