-- Per-account 10-second window summaries of the stored withdrawals:
-- total, name of the row with the greatest seq (even when null), null location.
SELECT to_timestamp(epoch_us(arrival_ts) // 10000000 * 10)      AS window_start,
       to_timestamp(epoch_us(arrival_ts) // 10000000 * 10 + 10) AS window_end,
       accountNumber,
       arg_max_null(name, seq)                                 AS name,
       sum(amountToWithDraw)                                   AS amountToWithDraw,
       CAST(NULL AS VARCHAR)                                   AS atmLocation
FROM withdrawals
WHERE arrival_ts IS NOT NULL
GROUP BY 1, 2, 3
