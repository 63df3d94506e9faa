-- Record values delivered two or more times, byte for byte.
SELECT value, count(*) AS copies, min(kafka_ts) AS first_seen, max(kafka_ts) AS last_seen
FROM raw_records
WHERE value IS NOT NULL
GROUP BY value
HAVING count(*) >= 2
