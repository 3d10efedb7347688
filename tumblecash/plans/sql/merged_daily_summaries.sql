-- Daily summaries merged with the withdrawals newer than each day's last_seq.
WITH target AS (
    SELECT DISTINCT * FROM window_summaries
),
new_rows AS (
    SELECT *, to_timestamp(epoch_us(arrival_ts) // 86400000000 * 86400) AS day
    FROM withdrawals
    WHERE arrival_ts IS NOT NULL
),
fresh AS (
    SELECT n.accountNumber, n.day,
           sum(n.amountToWithDraw)     AS total,
           count(*)                    AS rows_added,
           max(n.seq)                  AS last,
           arg_max_null(n.name, n.seq) AS name
    FROM new_rows n
    LEFT JOIN target t ON t.accountNumber = n.accountNumber AND t.window_start = n.day
    WHERE t.last_seq IS NULL OR n.seq > t.last_seq
    GROUP BY 1, 2
)
SELECT coalesce(t.accountNumber, f.accountNumber)                       AS accountNumber,
       coalesce(t.window_start, f.day)                                  AS window_start,
       coalesce(t.window_start, f.day) + INTERVAL 1 DAY                 AS window_end,
       CASE WHEN f.last IS NOT NULL THEN f.name ELSE t.name END         AS name,
       coalesce(t.amountToWithDraw, 0) + coalesce(f.total, 0)           AS amountToWithDraw,
       CAST(NULL AS VARCHAR)                                            AS atmLocation,
       CASE WHEN f.last IS NULL THEN t.last_seq
            WHEN t.last_seq IS NULL THEN f.last
            ELSE greatest(t.last_seq, f.last) END                       AS last_seq,
       coalesce(t.row_count, 0) + coalesce(f.rows_added, 0)             AS row_count
FROM target t
FULL OUTER JOIN fresh f ON t.accountNumber = f.accountNumber AND t.window_start = f.day
