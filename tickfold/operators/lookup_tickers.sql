-- Each distinct account user with the directory's ticker.  Reference for lookup_tickers.
SELECT u.user_name, d.ticker
FROM (SELECT DISTINCT user_name FROM accounts) u
LEFT JOIN directory d ON d.user_name = u.user_name
