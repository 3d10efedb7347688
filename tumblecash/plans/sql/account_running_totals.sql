-- Each withdrawal with its account's cumulative total and count up to its seq.
SELECT seq,
       accountNumber,
       sum(amountToWithDraw) OVER w AS running_total,
       count(*) OVER w              AS running_count
FROM withdrawals
WINDOW w AS (PARTITION BY accountNumber ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
