-- One row per queue record identity (topic, partition, offset); landed copies are identical.
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM atm_messages
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
