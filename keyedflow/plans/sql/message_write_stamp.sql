-- Every record's write time in epoch nanoseconds.
SELECT DISTINCT topic, partition, "offset", epoch_us(timestamp) * 1000 AS write_ns FROM topic_messages
