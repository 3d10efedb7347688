-- Per-account 10-second window totals folded left to right in seq order.
SELECT to_timestamp(epoch_us(arrival_ts) // 10000000 * 10)      AS window_start,
       to_timestamp(epoch_us(arrival_ts) // 10000000 * 10 + 10) AS window_end,
       accountNumber,
       list_reduce(list(amountToWithDraw ORDER BY seq), lambda a, b: a + b, 0.0::DOUBLE) AS amountToWithDraw,
       count(*) AS row_count
FROM withdrawals
WHERE arrival_ts IS NOT NULL
GROUP BY 1, 2, 3
