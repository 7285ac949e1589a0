-- Per topic partition: counts, offset and time ranges, lost offsets, null keys and values.
WITH d AS (SELECT DISTINCT topic, partition, "offset", timestamp, key IS NULL AS nk, value IS NULL AS nv FROM topic_messages),
     c AS (SELECT topic, partition, count(*) AS row_count FROM topic_messages GROUP BY 1, 2)
SELECT d.topic, d.partition, any_value(c.row_count) AS row_count, count(*) AS records, any_value(c.row_count) - count(*) AS redelivered,
  min("offset") AS min_offset, max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
  min(timestamp) AS first_ts, max(timestamp) AS last_ts, count(*) FILTER (WHERE nk) AS null_keys, count(*) FILTER (WHERE nv) AS null_values
FROM d JOIN c USING (topic, partition) GROUP BY d.topic, d.partition
