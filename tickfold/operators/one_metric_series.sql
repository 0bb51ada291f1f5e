-- The profit series of every user's resolved history.  Reference for one_metric_series.
WITH latest AS (
    SELECT * FROM graph_points
    QUALIFY row_number() OVER (PARTITION BY user_name, trade_date, time_new ORDER BY batch_id DESC) = 1
),
parts AS (
    SELECT *, time_new // 10000000000000 AS hh, (time_new // 100000000000) % 100 AS mi,
           (time_new // 1000000000) % 100 AS ss
    FROM latest
)
SELECT user_name, trade_date, time_new,
       CASE WHEN time_new >= 0 AND hh < 24 AND mi < 60 AND ss < 60 THEN
           make_timestamp(epoch_us(trade_date::TIMESTAMP) + (hh * 3600 + mi * 60 + ss) * 1000000
                          + (time_new % 1000000000) // 1000) END AS ts,
       'profit' AS metric, round(profit, 4)::DECIMAL(18,4) AS value
FROM parts
