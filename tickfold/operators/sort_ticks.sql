-- Every raw tick numbered by day, numeric time, ticker, price and volume.  Reference for sort_ticks.
SELECT row_number() OVER (ORDER BY trade_date NULLS LAST, time_new NULLS LAST, ticker NULLS LAST,
                                   price NULLS LAST, volume NULLS LAST) AS position,
       trade_date, time_new, ticker, volume, price
FROM ticks
