-- Users with more than one account row and their sorted tickers.  Reference for duplicate_users.
SELECT user_name, count(*)::BIGINT AS rows, list_sort(list(ticker)) AS tickers
FROM accounts GROUP BY user_name HAVING count(*) > 1
