-- Per queue partition: the next offset to read and the number of distinct offsets.
SELECT topic, "partition", max("offset") + 1 AS next_offset, count(DISTINCT "offset") AS records
FROM atm_messages
GROUP BY 1, 2
