-- Resolved accounts formatted for display.  Reference for account_snapshot.
WITH a AS (
    SELECT a.ticker, a.user_name, a.time, a.numb_share,
           round(a.previous_price, 4)::DECIMAL(18,4) AS previous_price, round(a.cash, 4)::DECIMAL(18,4) AS cash,
           round(a.buy, 4)::DECIMAL(18,4) AS buy, round(a.sell, 4)::DECIMAL(18,4) AS sell,
           round(a.profit, 4)::DECIMAL(18,4) AS profit, round(a.total_value, 4)::DECIMAL(18,4) AS total_value
    FROM directory d JOIN accounts a ON a.user_name = d.user_name AND a.ticker = d.ticker
)
SELECT user_name, ticker, time::VARCHAR AS time,
       round_even(previous_price, 2)::DECIMAL(18,2)::VARCHAR AS previous_price,
       round_even(cash, 2)::DECIMAL(18,2)::VARCHAR AS cash,
       numb_share::VARCHAR AS numb_share,
       round_even(buy, 2)::DECIMAL(18,2)::VARCHAR AS buy,
       round_even(sell, 2)::DECIMAL(18,2)::VARCHAR AS sell,
       round_even(profit, 2)::DECIMAL(18,2)::VARCHAR AS profit,
       total_value::VARCHAR AS total_value
FROM a
