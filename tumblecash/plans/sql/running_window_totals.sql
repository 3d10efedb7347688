-- Each withdrawal with its account's 10-second window total up to its seq.
SELECT seq,
       accountNumber,
       to_timestamp(epoch_us(arrival_ts) // 10000000 * 10) AS window_start,
       name,
       sum(amountToWithDraw) OVER (
           PARTITION BY accountNumber, epoch_us(arrival_ts) // 10000000
           ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM withdrawals
WHERE arrival_ts IS NOT NULL
