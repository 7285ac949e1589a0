-- Every distinct record of every topic with its UTC day.
SELECT DISTINCT topic, CAST(timezone('UTC', timestamp) AS DATE) AS day, partition, "offset", key, value, timestamp, timestampType FROM topic_messages
