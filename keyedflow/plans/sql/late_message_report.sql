-- Records more than a minute behind earlier records of their partition.
WITH r AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM topic_messages),
     h AS (SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_ts FROM r)
SELECT topic, partition, "offset", timestamp, (epoch_us(high_ts) - epoch_us(timestamp)) // 1000 AS lateness_ms
FROM h WHERE (epoch_us(high_ts) - epoch_us(timestamp)) // 1000 > 60000
