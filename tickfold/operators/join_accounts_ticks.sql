-- Every account paired with its ticker's batch tick.  Reference for join_accounts_ticks.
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
                ELSE pu - pu % 100 + 100 END AS p
    FROM valid
),
batch AS (
    SELECT * FROM rounded WHERE p > 0
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ts_us, time_new, p, volume) = 1
)
SELECT a.ticker, a.user_name, round(a.buy, 4)::DECIMAL(18,4) AS buy, round(a.cash, 4)::DECIMAL(18,4) AS cash, a.numb_share,
       round(a.previous_price, 4)::DECIMAL(18,4) AS previous_price, round(a.profit, 4)::DECIMAL(18,4) AS profit, round(a.sell, 4)::DECIMAL(18,4) AS sell,
       a.time, round(a.total_value, 4)::DECIMAL(18,4) AS total_value, b.time_new, b.volume, (b.p::DECIMAL(22,0) * 0.0001::DECIMAL(5,4))::DECIMAL(18,4) AS price
FROM accounts a JOIN batch b ON b.ticker = a.ticker
