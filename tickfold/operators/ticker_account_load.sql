-- Accounts, 8-second windows and steps per ticker.  Reference for ticker_account_load.
WITH parts AS (
    SELECT trade_date, time_new, ticker, volume, price,
           time_new // 10000000000000 AS hh, (time_new // 100000000000) % 100 AS mi,
           (time_new // 1000000000) % 100 AS ss
    FROM ticks
),
valid AS (
    SELECT ticker,
           epoch_us(trade_date::TIMESTAMP) + (hh * 3600 + mi * 60 + ss) * 1000000
               + (time_new % 1000000000) // 1000 AS ts_us,
           (round(price, 4)::DECIMAL(18,4) * 10000)::BIGINT AS pu
    FROM parts
    WHERE time_new IS NOT NULL AND ticker IS NOT NULL AND volume IS NOT NULL AND price IS NOT NULL
      AND ticker <> '' AND volume >= 0 AND NOT isnan(price) AND price > 0
      AND time_new >= 0 AND hh < 24 AND mi < 60 AND ss < 60
),
rounded AS (
    SELECT ticker, ts_us,
           CASE WHEN pu % 100 > 50 THEN pu - pu % 100 + 100
                WHEN pu % 100 < 50 THEN pu - pu % 100
                WHEN ((pu - pu % 100) // 100) % 2 = 0 THEN pu - pu % 100
                ELSE pu - pu % 100 + 100 END AS p
    FROM valid
),
win AS (
    SELECT ticker, count(DISTINCT ts_us - ts_us % 8000000) AS windows FROM rounded WHERE p > 0 GROUP BY ticker
),
acc AS (SELECT ticker, count(*) AS accounts FROM accounts GROUP BY ticker),
tickers AS (
    SELECT ticker FROM acc UNION SELECT ticker FROM win UNION SELECT DISTINCT ticker FROM valid
),
load AS (
    SELECT t.ticker, coalesce(acc.accounts, 0)::BIGINT AS accounts, coalesce(win.windows, 0)::BIGINT AS windows
    FROM tickers t LEFT JOIN acc ON acc.ticker = t.ticker LEFT JOIN win ON win.ticker = t.ticker
)
SELECT ticker, accounts, windows, accounts * windows AS steps,
       CASE WHEN sum(accounts * windows) OVER () > 0
            THEN (accounts * windows) / (sum(accounts * windows) OVER ())::DOUBLE ELSE 0.0 END AS steps_share
FROM load
