-- Directory and account disagreements, one row per problem.  Reference for directory_gaps.
SELECT d.user_name, d.ticker, 'no_account' AS issue
FROM directory d WHERE d.user_name NOT IN (SELECT user_name FROM accounts)
UNION ALL
SELECT DISTINCT a.user_name, NULL::VARCHAR, 'no_directory'
FROM accounts a WHERE a.user_name NOT IN (SELECT user_name FROM directory WHERE user_name IS NOT NULL)
UNION ALL
SELECT d.user_name, d.ticker, 'ticker_mismatch'
FROM directory d
WHERE d.user_name IN (SELECT user_name FROM accounts)
  AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.user_name = d.user_name AND a.ticker = d.ticker)
