-- Distinct (trade_date, time_new) with clock text and UTC timestamp.  Reference for decode_tick_times.
WITH pairs AS (
    SELECT DISTINCT trade_date, time_new FROM ticks WHERE time_new IS NOT NULL
),
parts AS (
    SELECT *, time_new // 10000000000000 AS hh, (time_new // 100000000000) % 100 AS mi,
           (time_new // 1000000000) % 100 AS ss, (time_new % 1000000000) // 1000 AS us,
           time_new >= 0 AND time_new // 10000000000000 < 24 AND (time_new // 100000000000) % 100 < 60
               AND (time_new // 1000000000) % 100 < 60 AS ok
    FROM pairs
)
SELECT trade_date, time_new,
       CASE WHEN ok THEN printf('%02d:%02d:%02d.%06d', hh, mi, ss, us) END AS clock,
       CASE WHEN ok THEN make_timestamp(epoch_us(trade_date::TIMESTAMP) + (hh * 3600 + mi * 60 + ss) * 1000000 + us) END AS ts
FROM parts
