-- The directory with applied sign-ups upserted.  Reference for directory_after_registration.
WITH checked AS (
    SELECT *, user_name IS NOT NULL AND user_name <> '' AND ticker IS NOT NULL AND ticker <> ''
              AND buy IS NOT NULL AND NOT isnan(buy) AND buy >= 0
              AND sell IS NOT NULL AND NOT isnan(sell) AND sell >= 0
              AND cash_start IS NOT NULL AND NOT isnan(cash_start) AND cash_start >= 0 AS valid
    FROM registrations
),
applied AS (
    SELECT user_name, ticker FROM checked WHERE valid
    QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY requested_at DESC, request_seq DESC) = 1
)
SELECT user_name, ticker FROM directory WHERE user_name NOT IN (SELECT user_name FROM applied)
UNION ALL
SELECT user_name, ticker FROM applied
