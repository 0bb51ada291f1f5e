-- Broken account rules, one row per row and problem.  Reference for validate_accounts.
WITH flags AS (
    SELECT ticker, user_name, [
        CASE WHEN buy IS NULL OR cash IS NULL OR numb_share IS NULL OR previous_price IS NULL
                  OR profit IS NULL OR sell IS NULL OR time IS NULL OR total_value IS NULL THEN 'null_value' END,
        CASE WHEN cash < 0 THEN 'negative_cash' END,
        CASE WHEN numb_share < 0 THEN 'negative_shares' END,
        CASE WHEN (numb_share = 0) <> (round(total_value, 4) = 0) THEN 'basis_mismatch' END,
        CASE WHEN buy < 0 OR sell < 0 THEN 'bad_threshold' END,
        CASE WHEN (round(previous_price, 4) = 0) <> (time = 0) THEN 'no_anchor' END
    ] AS problems
    FROM accounts
)
SELECT ticker, user_name, problem
FROM (SELECT ticker, user_name, unnest(problems) AS problem FROM flags)
WHERE problem IS NOT NULL
