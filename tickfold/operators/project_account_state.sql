-- Updated accounts of one batch (buy, sell or hold).  Reference for project_account_state.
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
),
acc AS (
    SELECT ticker, user_name, buy AS buy_raw, sell AS sell_raw,
           (round(buy, 4)::DECIMAL(18,4) * 10000)::BIGINT AS buy,
           (round(sell, 4)::DECIMAL(18,4) * 10000)::BIGINT AS sell,
           (round(cash, 4)::DECIMAL(18,4) * 10000)::BIGINT AS cash,
           numb_share AS ns,
           (round(total_value, 4)::DECIMAL(18,4) * 10000)::BIGINT AS tv,
           (round(profit, 4)::DECIMAL(18,4) * 10000)::BIGINT AS pr,
           (round(previous_price, 4)::DECIMAL(18,4) * 10000)::BIGINT AS pp,
           time AS tm
    FROM accounts
    WHERE ticker IS NOT NULL AND user_name IS NOT NULL AND buy IS NOT NULL AND cash IS NOT NULL
      AND numb_share IS NOT NULL AND previous_price IS NOT NULL AND profit IS NOT NULL
      AND sell IS NOT NULL AND time IS NOT NULL AND total_value IS NOT NULL
),
judged AS (
    SELECT a.*, b.time_new, b.p, b.volume,
           CASE WHEN b.volume = 0 OR (abs(b.p - a.pp) < a.buy AND abs(b.p - a.pp) < a.sell) THEN 'idle'
                WHEN a.pp - b.p > a.buy THEN 'buy'
                WHEN b.p - a.pp > a.sell THEN 'sell'
                ELSE 'hold' END AS action,
           (a.cash - ((a.cash % b.p) + b.p) % b.p) // b.p AS q
    FROM acc a JOIN batch b ON b.ticker = a.ticker
),
stepped AS (
    SELECT ticker, user_name, action,
           CASE WHEN action = 'buy' THEN cash - q * p WHEN action = 'sell' THEN cash + tv ELSE cash END AS cash,
           CASE WHEN action = 'buy' THEN ns + q WHEN action = 'sell' THEN 0 ELSE ns END AS ns,
           CASE WHEN action = 'buy' THEN tv + q * p WHEN action = 'sell' THEN 0 ELSE tv END AS tv,
           CASE WHEN action = 'sell' THEN pr + ns * p - tv ELSE pr END AS pr,
           CASE WHEN action IN ('buy', 'sell') THEN p ELSE pp END AS pp,
           CASE WHEN action IN ('buy', 'sell') THEN time_new ELSE tm END AS tm
    FROM judged
)
SELECT a.ticker, a.user_name, round(a.buy, 4)::DECIMAL(18,4) AS buy,
       coalesce((s.cash::DECIMAL(22,0) * 0.0001::DECIMAL(5,4))::DECIMAL(18,4), round(a.cash, 4)::DECIMAL(18,4)) AS cash,
       coalesce(s.ns, a.numb_share) AS numb_share,
       coalesce((s.pp::DECIMAL(22,0) * 0.0001::DECIMAL(5,4))::DECIMAL(18,4), round(a.previous_price, 4)::DECIMAL(18,4)) AS previous_price,
       coalesce((s.pr::DECIMAL(22,0) * 0.0001::DECIMAL(5,4))::DECIMAL(18,4), round(a.profit, 4)::DECIMAL(18,4)) AS profit,
       round(a.sell, 4)::DECIMAL(18,4) AS sell,
       coalesce(s.tm, a.time) AS time,
       coalesce((s.tv::DECIMAL(22,0) * 0.0001::DECIMAL(5,4))::DECIMAL(18,4), round(a.total_value, 4)::DECIMAL(18,4)) AS total_value
FROM accounts a JOIN stepped s ON s.ticker = a.ticker AND s.user_name = a.user_name
WHERE s.action <> 'idle'
