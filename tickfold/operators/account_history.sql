-- Every user's resolved history in time order with clock times.  Reference for account_history.
WITH latest AS (
    SELECT * FROM graph_points
    QUALIFY row_number() OVER (PARTITION BY user_name, trade_date, time_new ORDER BY batch_id DESC) = 1
),
parts AS (
    SELECT *, time_new // 10000000000000 AS hh, (time_new // 100000000000) % 100 AS mi,
           (time_new // 1000000000) % 100 AS ss, (time_new % 1000000000) // 1000 AS us,
           time_new >= 0 AND time_new // 10000000000000 < 24 AND (time_new // 100000000000) % 100 < 60
               AND (time_new // 1000000000) % 100 < 60 AS ok
    FROM latest
)
SELECT user_name,
       row_number() OVER (PARTITION BY user_name ORDER BY trade_date, time_new) AS position,
       trade_date, time_new,
       CASE WHEN ok THEN make_timestamp(epoch_us(trade_date::TIMESTAMP) + (hh * 3600 + mi * 60 + ss) * 1000000 + us) END AS ts,
       CASE WHEN ok THEN printf('%02d:%02d:%02d.%06d', hh, mi, ss, us) END AS clock,
       round(cash, 4)::DECIMAL(18,4) AS cash, numb_share, round(price, 4)::DECIMAL(18,4) AS price,
       round(profit, 4)::DECIMAL(18,4) AS profit, round(total_value, 4)::DECIMAL(18,4) AS total_value
FROM parts
