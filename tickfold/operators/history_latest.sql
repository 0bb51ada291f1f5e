-- Stored history with retries resolved: the latest batch per user and tick.  Reference for history_latest.
SELECT user_name, trade_date, time_new, ticker,
       round(buy, 4)::DECIMAL(18,4) AS buy, round(cash, 4)::DECIMAL(18,4) AS cash, numb_share,
       round(previous_price, 4)::DECIMAL(18,4) AS previous_price, round(profit, 4)::DECIMAL(18,4) AS profit,
       round(sell, 4)::DECIMAL(18,4) AS sell, time, round(total_value, 4)::DECIMAL(18,4) AS total_value,
       volume, round(price, 4)::DECIMAL(18,4) AS price, batch_id
FROM graph_points
QUALIFY row_number() OVER (PARTITION BY user_name, trade_date, time_new ORDER BY batch_id DESC) = 1
