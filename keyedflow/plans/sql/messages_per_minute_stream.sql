-- Distinct records per topic and one-minute window of record time.
WITH r AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM topic_messages)
SELECT topic, time_bucket(INTERVAL 1 MINUTE, timestamp) AS window_start, time_bucket(INTERVAL 1 MINUTE, timestamp) + INTERVAL 1 MINUTE AS window_end, count(*) AS records
FROM r GROUP BY 1, 2, 3
