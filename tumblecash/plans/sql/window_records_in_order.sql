-- Every withdrawal of each account and 10-second window, as a list in seq order.
SELECT to_timestamp(epoch_us(arrival_ts) // 10000000 * 10) AS window_start,
       accountNumber,
       list({'seq': seq, 'name': name, 'amountToWithDraw': amountToWithDraw, 'atmLocation': atmLocation}
            ORDER BY seq) AS records
FROM withdrawals
WHERE arrival_ts IS NOT NULL
GROUP BY 1, 2
