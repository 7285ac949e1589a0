-- Every record of the person topic with its envelope, redelivered copies included.
SELECT key, value, topic, partition, "offset", timestamp, timestampType FROM topic_messages WHERE topic = 'crm.person.v1'
