-- Per-account UTC-day summaries of the stored withdrawals, with last seq and row count.
SELECT to_timestamp(epoch_us(arrival_ts) // 86400000000 * 86400)         AS window_start,
       to_timestamp(epoch_us(arrival_ts) // 86400000000 * 86400 + 86400) AS window_end,
       accountNumber,
       arg_max_null(name, seq)                                           AS name,
       sum(amountToWithDraw)                                             AS amountToWithDraw,
       CAST(NULL AS VARCHAR)                                             AS atmLocation,
       max(seq)                                                          AS last_seq,
       count(*)                                                          AS row_count
FROM withdrawals
WHERE arrival_ts IS NOT NULL
GROUP BY 1, 2, 3
