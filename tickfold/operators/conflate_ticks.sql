-- First tick of each ticker and 8-second epoch-aligned window, prices rounded
-- to cents with ties to even (integer ten-thousandths).  Reference for conflate_ticks.
WITH parts AS (
    SELECT trade_date, time_new, ticker, volume, price,
           time_new // 10000000000000 AS hh,
           (time_new // 100000000000) % 100 AS mi,
           (time_new // 1000000000) % 100 AS ss
    FROM ticks
),
valid AS (
    SELECT trade_date, time_new, ticker, volume,
           epoch_us(trade_date::TIMESTAMP) + (hh * 3600 + mi * 60 + ss) * 1000000
               + (time_new % 1000000000) // 1000 AS ts_us,
           (round(price, 4)::DECIMAL(18,4) * 10000)::BIGINT AS pu
    FROM parts
    WHERE time_new IS NOT NULL AND ticker IS NOT NULL AND volume IS NOT NULL AND price IS NOT NULL
      AND ticker <> '' AND volume >= 0 AND NOT isnan(price) AND price > 0
      AND time_new >= 0 AND hh < 24 AND mi < 60 AND ss < 60
),
rounded AS (
    SELECT *,
           CASE WHEN pu % 100 > 50 THEN pu - pu % 100 + 100
                WHEN pu % 100 < 50 THEN pu - pu % 100
                WHEN ((pu - pu % 100) // 100) % 2 = 0 THEN pu - pu % 100
                ELSE pu - pu % 100 + 100 END AS p,
           ts_us - ts_us % 8000000 AS win
    FROM valid
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, win ORDER BY ts_us, time_new, p, volume) AS rn
    FROM rounded WHERE p > 0
)
SELECT ticker,
       make_timestamp(win) AS window_start,
       make_timestamp(win + 8000000) AS window_end,
       trade_date,
       make_timestamp(ts_us) AS ts,
       time_new, volume,
       (p::DECIMAL(22,0) * 0.0001::DECIMAL(5,4))::DECIMAL(18,4) AS price
FROM ranked WHERE rn = 1
