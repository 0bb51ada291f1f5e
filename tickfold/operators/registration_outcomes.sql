-- Each sign-up request as applied, superseded or rejected.  Reference for registration_outcomes.
WITH checked AS (
    SELECT *, user_name IS NOT NULL AND user_name <> '' AND ticker IS NOT NULL AND ticker <> ''
              AND buy IS NOT NULL AND NOT isnan(buy) AND buy >= 0
              AND sell IS NOT NULL AND NOT isnan(sell) AND sell >= 0
              AND cash_start IS NOT NULL AND NOT isnan(cash_start) AND cash_start >= 0 AS valid
    FROM registrations
),
ranked AS (
    SELECT *, CASE WHEN valid THEN row_number() OVER (
                  PARTITION BY valid, user_name ORDER BY requested_at DESC, request_seq DESC) END AS rn
    FROM checked
)
SELECT request_seq, user_name,
       CASE WHEN NOT valid THEN 'rejected' WHEN rn = 1 THEN 'applied' ELSE 'superseded' END AS outcome
FROM ranked
