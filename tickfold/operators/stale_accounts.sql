-- Account rows on a ticker other than the directory's.  Reference for stale_accounts.
SELECT a.ticker, a.user_name, d.ticker AS directory_ticker
FROM accounts a JOIN directory d ON d.user_name = a.user_name
WHERE a.ticker <> d.ticker
