-- The account table after applying sign-ups.  Reference for register_accounts.
WITH checked AS (
    SELECT *, user_name IS NOT NULL AND user_name <> '' AND ticker IS NOT NULL AND ticker <> ''
              AND buy IS NOT NULL AND NOT isnan(buy) AND buy >= 0
              AND sell IS NOT NULL AND NOT isnan(sell) AND sell >= 0
              AND cash_start IS NOT NULL AND NOT isnan(cash_start) AND cash_start >= 0 AS valid
    FROM registrations
),
applied AS (
    SELECT * FROM checked WHERE valid
    QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY requested_at DESC, request_seq DESC) = 1
)
SELECT ticker, user_name,
       round(buy, 4)::DECIMAL(18,4) AS buy, round(cash, 4)::DECIMAL(18,4) AS cash,
       numb_share::BIGINT AS numb_share, round(previous_price, 4)::DECIMAL(18,4) AS previous_price,
       round(profit, 4)::DECIMAL(18,4) AS profit, round(sell, 4)::DECIMAL(18,4) AS sell,
       time::BIGINT AS time, round(total_value, 4)::DECIMAL(18,4) AS total_value
FROM accounts
WHERE user_name NOT IN (SELECT user_name FROM applied)
UNION ALL
SELECT ticker, user_name, round(buy, 4)::DECIMAL(18,4), round(cash_start, 4)::DECIMAL(18,4), 0::BIGINT,
       0::DECIMAL(18,4), 0::DECIMAL(18,4), round(sell, 4)::DECIMAL(18,4), 0::BIGINT, 0::DECIMAL(18,4)
FROM applied
