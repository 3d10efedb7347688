-- Per-account summaries for 10-second, hourly and daily windows.
SELECT CAST(s.size AS INTEGER)                                         AS window_seconds,
       to_timestamp(epoch_us(arrival_ts) // (s.size::BIGINT * 1000000) * s.size)          AS window_start,
       to_timestamp(epoch_us(arrival_ts) // (s.size::BIGINT * 1000000) * s.size + s.size) AS window_end,
       accountNumber,
       arg_max_null(name, seq)                                         AS name,
       sum(amountToWithDraw)                                           AS amountToWithDraw,
       count(*)                                                        AS row_count
FROM withdrawals, (VALUES (10), (3600), (86400)) AS s(size)
WHERE arrival_ts IS NOT NULL
GROUP BY 1, 2, 3, 4
