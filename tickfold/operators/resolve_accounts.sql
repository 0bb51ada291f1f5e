-- Accounts on exactly the directory's (ticker, user_name).  Reference for resolve_accounts.
SELECT a.ticker, a.user_name,
       round(a.buy, 4)::DECIMAL(18,4) AS buy, round(a.cash, 4)::DECIMAL(18,4) AS cash,
       a.numb_share::BIGINT AS numb_share, round(a.previous_price, 4)::DECIMAL(18,4) AS previous_price,
       round(a.profit, 4)::DECIMAL(18,4) AS profit, round(a.sell, 4)::DECIMAL(18,4) AS sell,
       a.time::BIGINT AS time, round(a.total_value, 4)::DECIMAL(18,4) AS total_value
FROM directory d JOIN accounts a ON a.user_name = d.user_name AND a.ticker = d.ticker
