-- Repairs that make accounts and directory agree, one row per user.  Reference for reconcile_directory.
WITH users AS (SELECT user_name FROM accounts UNION SELECT user_name FROM directory),
found AS (
  SELECT u.user_name, d.ticker AS listed,
         (SELECT count(*) FROM accounts a WHERE a.user_name = u.user_name) AS held,
         (SELECT count(*) FROM accounts a WHERE a.user_name = u.user_name AND a.ticker = d.ticker) AS current,
         (SELECT min(a.ticker) FROM accounts a WHERE a.user_name = u.user_name) AS one,
         (SELECT list(a.ticker ORDER BY a.ticker) FROM accounts a WHERE a.user_name = u.user_name AND a.ticker != d.ticker) AS others
  FROM users u LEFT JOIN directory d USING (user_name)
)
SELECT user_name,
       CASE WHEN current = 0 AND held = 1 THEN one ELSE listed END AS ticker,
       CASE WHEN current > 0 AND held = current THEN 'unchanged' WHEN current > 0 OR held = 1 THEN 'repaired' ELSE 'unresolved' END AS outcome,
       CASE WHEN current > 0 THEN coalesce(others, []) ELSE [] END AS removed_tickers
FROM found
