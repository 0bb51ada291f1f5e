-- The account table with money rounded to four decimals.  Reference for scan_accounts.
SELECT ticker, user_name,
       round(buy, 4)::DECIMAL(18,4) AS buy, round(cash, 4)::DECIMAL(18,4) AS cash,
       numb_share::BIGINT AS numb_share, round(previous_price, 4)::DECIMAL(18,4) AS previous_price,
       round(profit, 4)::DECIMAL(18,4) AS profit, round(sell, 4)::DECIMAL(18,4) AS sell,
       time::BIGINT AS time, round(total_value, 4)::DECIMAL(18,4) AS total_value
FROM accounts
